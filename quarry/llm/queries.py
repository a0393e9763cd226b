"""The corpus jobs as queries of (spark, data_dir) over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (benchmark, html, language_id, language_model, mixing, neighbours, packing, repeats, secrets, similar,
                        token_files)
from quarry.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list its documents as read back."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.read_documents(spark, token_files.write_token_files(docs, tokenizer_file()))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once repeated passages of 35 words or more are gone."""
    out = repeats.remove_repeats(read_table(spark, data_dir, "documents"), width=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 per cent or more."""
    return similar.similar_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)


def _checksum_class(modulus: int):
    """crc32 of the document id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_checksum_class(4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(~held_out).select("lang", "text"))
    return language_id.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in a document, whole or with a few characters changed."""
    return benchmark.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_pages(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model learned from six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), _checksum_class(7) == 2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other embeddings of every hundredth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents: where they stand, how they begin and how sure the forest is."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents")).where("is_secret")
    return found.select("doc_id", F.left("value", F.lit(4)).alias("begins"), F.col("length").cast("int").alias("length"), "probability")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix half as large again as the corpus; sources weigh 3, 1 and 2 in turn by name."""
    docs = read_table(spark, data_dir, "documents")
    names = sorted((r["source"] for r in docs.select("source").distinct().collect()), key=lambda name: (name is None, name))
    return mixing.mix_sources(docs, {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)})
