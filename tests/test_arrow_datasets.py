"""Arrow dataset folders: round trips, what is read, and writes that stop halfway."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.plans import digits
from quarry.sources.arrow_datasets import read_dataset, write_dataset

ROWS = [(i, ["train", "test", "train"][i % 3], [[i, 255]], None if i == 4 else i / 2) for i in range(20)]
SCHEMA = "id long, split string, pixels array<array<smallint>>, size double"


def test_round_trip_reads_only_listed_files(spark, tmp_path):
    path = str(tmp_path / "data")
    write_dataset(spark.createDataFrame(ROWS, SCHEMA).repartition(3), path, unsigned=["pixels"])
    assert json.load(open(f"{path}/dataset_dict.json")) == {"splits": ["test", "train"]}
    files = [f["filename"] for f in json.load(open(f"{path}/train/state.json"))["_data_files"]]
    assert files == [f"data-{i:05d}-of-{len(files):05d}.arrow" for i in range(len(files))] and len(files) == 3
    info = json.load(open(f"{path}/train/dataset_info.json"))
    assert info["splits"]["train"]["num_examples"] == sum(r[1] == "train" for r in ROWS)
    assert info["features"]["pixels"] == {"feature": {"feature": {"dtype": "uint8", "_type": "Value"}, "_type": "Sequence"}, "_type": "Sequence"}
    with pa.OSFile(f"{path}/train/{files[0]}") as source:
        assert pa.ipc.open_stream(source).schema.field("pixels").type == pa.list_(pa.list_(pa.uint8()))

    open(f"{path}/train/left-over.arrow", "w").write("not a file of the dataset")
    back = read_dataset(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema] == [
        ("id", "bigint"), ("pixels", "array<array<smallint>>"), ("size", "double"), ("split", "string")]
    assert sorted(map(tuple, back.select("id", "split", "pixels", "size").collect())) == ROWS
    os.rename(f"{path}/test/{json.load(open(f'{path}/test/state.json'))['_data_files'][0]['filename']}", f"{path}/test/gone")
    assert read_dataset(spark, path, "train").count() == sum(r[1] == "train" for r in ROWS)
    with pytest.raises(Exception, match="already holds a dataset"):
        write_dataset(spark.createDataFrame(ROWS, SCHEMA), path)
    with pytest.raises(Exception, match="no split other"):
        read_dataset(spark, path, "other").collect()


def test_a_failed_write_leaves_nothing_that_loads(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    with pytest.raises(Exception, match="made to fail"):
        write_dataset(rows.withColumn("size", F.when(F.col("id") == 7, F.raise_error(F.lit("made to fail")).cast("double")).otherwise(F.col("size"))), str(tmp_path / "half"))
    with pytest.raises(Exception):
        read_dataset(spark, str(tmp_path / "half")).collect()
    write_dataset(rows.limit(0), str(tmp_path / "empty"))
    assert read_dataset(spark, str(tmp_path / "empty")).collect() == []


def test_digit_images_survive_the_folder(spark, small_dir):
    key = lambda df: sorted(map(str, df.select("image_id", "label", "split", "image2D", "image1D").collect()))
    assert key(digits.digit_dataset_folder(spark, small_dir)) == key(digits.ingest_digit_images(spark, small_dir))
