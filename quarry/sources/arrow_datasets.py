"""Arrow dataset folders, as training scripts save and load them, as a Spark data source.

A folder holds ``dataset_dict.json``, which lists the splits, and a subfolder
for each split with Arrow stream files, ``state.json``, which lists them, and
``dataset_info.json`` with the column types and the number of rows::

    write_dataset(images, "/data/digits", unsigned=["pixels"])
    train = read_dataset(spark, "/data/digits", "train")

Tasks write files under names of their own.  Only when all have succeeded are
the files named and listed, and the list of splits comes last, so a write that
stops halfway leaves nothing that loads.  A reader opens the listed files of
the wanted splits and no others, one task for each file.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quarry.session import ship_code

FORMAT = "arrow-dataset"
_SIGNED = {pa.uint8(): pa.int16(), pa.uint16(): pa.int32(), pa.uint32(): pa.int64()}


def _replaced(kind: pa.DataType, types: dict[pa.DataType, pa.DataType]) -> pa.DataType:
    """``kind`` with the values of lists, at any depth, of another type."""
    return pa.list_(_replaced(kind.value_type, types)) if pa.types.is_list(kind) else types.get(kind, kind)


def _feature(kind: pa.DataType) -> dict:
    if pa.types.is_list(kind):
        return {"feature": _feature(kind.value_type), "_type": "Sequence"}
    return {"dtype": {"double": "float64", "float": "float32"}.get(str(kind), str(kind)), "_type": "Value"}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _read_json(path: str) -> dict:
    system, place = _open(path)
    with system.open_input_stream(place) as source:
        return json.loads(source.read())


def _write_json(path: str, value: dict) -> None:
    system, place = _open(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place) as out:
        out.write(json.dumps(value, indent=2).encode())


@dataclass
class _Written(WriterCommitMessage):
    """Files of one task by split: name, rows and bytes."""

    files: dict[str, tuple[str, int, int]]


@dataclass
class _File(InputPartition):
    split: str
    name: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, schema: pa.Schema, split_column: str):
        self.path, self.schema, self.split_column = path, schema, split_column

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        streams, rows = {}, defaultdict(int)
        name = f"part-{uuid.uuid4().hex}.arrow"
        for batch in iterator:
            table = pa.Table.from_batches([batch])
            for split in table.column(self.split_column).unique().to_pylist():
                if split is None:
                    raise ValueError("a row without a split belongs to no folder")
                if split not in streams:
                    system, place = _open(f"{self.path}/{split}")
                    system.create_dir(place, recursive=True)
                    out = system.open_output_stream(f"{place}/{name}")
                    streams[split] = out, pa.ipc.new_stream(out, self.schema)
                mine = table.filter(pa.compute.equal(table.column(self.split_column), split)).select(self.schema.names)
                streams[split][1].write_table(mine.cast(self.schema))
                rows[split] += mine.num_rows
        files = {}
        for split, (out, stream) in streams.items():
            stream.close()
            files[split] = name, rows[split], out.tell()
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        splits = defaultdict(list)
        for message in messages:
            for split, file in (message.files if message else {}).items():
                splits[split].append(file)
        sizes = {split: {"name": split, "num_bytes": sum(f[2] for f in files), "num_examples": sum(f[1] for f in files)} for split, files in splits.items()}
        for split, files in splits.items():
            names = [f"data-{i:05d}-of-{len(files):05d}.arrow" for i in range(len(files))]
            system, place = _open(f"{self.path}/{split}")
            for (written, _, _), name in zip(files, names):
                system.move(f"{place}/{written}", f"{place}/{name}")
            features = {field.name: _feature(field.type) for field in self.schema}
            _write_json(f"{self.path}/{split}/dataset_info.json", {"features": features, "splits": sizes})
            _write_json(f"{self.path}/{split}/state.json", {
                "_data_files": [{"filename": name} for name in names], "_fingerprint": uuid.uuid4().hex[:16], "_format_columns": None,
                "_format_kwargs": {}, "_format_type": None, "_output_all_columns": False, "_split": split})
        _write_json(f"{self.path}/dataset_dict.json", {"splits": sorted(splits)})

    def abort(self, messages: list[_Written | None]) -> None:
        """Leave the files: without a list of splits nothing reads them."""


class _Reader(DataSourceReader):
    def __init__(self, path: str, splits: list[str], schema: pa.Schema):
        self.path, self.splits, self.schema = path, splits, schema

    def partitions(self) -> list[_File]:
        return [_File(split, file["filename"]) for split in self.splits for file in _read_json(f"{self.path}/{split}/state.json")["_data_files"]] \
            or [_File("", "")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        system, place = _open(f"{self.path}/{partition.split}/{partition.name}")
        with system.open_input_stream(place) as source:
            for batch in pa.ipc.open_stream(source):
                table = pa.Table.from_batches([batch]).append_column("split", pa.array([partition.split] * batch.num_rows, pa.string()))
                yield from table.select(self.schema.names).cast(self.schema).to_batches()


class ArrowDataset(DataSource):
    """The data source behind ``read_dataset`` and ``write_dataset``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _splits(self) -> list[str]:
        known = _read_json(f"{self.options['path']}/dataset_dict.json")["splits"]
        wanted = self.options.get("split")
        if wanted and wanted not in known:
            raise ValueError(f"no split {wanted} in {known}")
        return [wanted] if wanted else known

    def _arrow_schema(self) -> pa.Schema:
        """Columns of the first file with unsigned numbers widened to what Spark knows, and the split."""
        path = self.options["path"]
        for split in self._splits():
            for file in _read_json(f"{path}/{split}/state.json")["_data_files"]:
                system, place = _open(f"{path}/{split}/{file['filename']}")
                with system.open_input_stream(place) as source:
                    fields = [pa.field(f.name, _replaced(f.type, _SIGNED)) for f in pa.ipc.open_stream(source).schema if f.name != "split"]
                return pa.schema([*fields, pa.field("split", pa.string())])
        return pa.schema([pa.field("split", pa.string())])

    def schema(self):
        return from_arrow_schema(self._arrow_schema())

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self._splits(), self._arrow_schema())

    def writer(self, schema, overwrite: bool) -> _Writer:
        path, split_column, unsigned = self.options["path"], self.options["splitcolumn"], json.loads(self.options["unsigned"])
        system, place = _open(f"{path}/dataset_dict.json")
        if system.get_file_info(place).type != fs.FileType.NotFound:
            raise FileExistsError(f"{path} already holds a dataset")
        signed = {kind: pa.uint8() for kind in (pa.int8(), pa.int16(), pa.int32(), pa.int64())}
        return _Writer(path, pa.schema([pa.field(f.name, _replaced(f.type, signed) if f.name in unsigned else f.type)
                                        for f in to_arrow_schema(schema) if f.name != split_column]), split_column)


def write_dataset(df: DataFrame, path: str, split_column: str = "split", unsigned: Sequence[str] = ()) -> None:
    """Save ``df`` as a dataset folder with one subfolder for each value of ``split_column``.

    Every partition of ``df`` writes one file for each split it holds.  The
    columns ``unsigned`` are stored as unsigned bytes, lists at any depth
    included; a value outside 0..255 is an error, and so are a null split and
    a path that already holds a dataset.  An empty table gives a dataset
    without splits.
    """
    ship_code(df.sparkSession)
    df.sparkSession.dataSource.register(ArrowDataset)
    df.write.format(FORMAT).mode("append").option("path", path).option("splitColumn", split_column) \
      .option("unsigned", json.dumps(list(unsigned))).save()


def read_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Rows of one split of a dataset folder, or of all, with the split as the last column."""
    ship_code(spark)
    spark.dataSource.register(ArrowDataset)
    reader = spark.read.format(FORMAT).option("path", path)
    return (reader.option("split", split) if split else reader).load()
