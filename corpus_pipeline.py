"""From raw documents to packed training sequences in five stages.

Texts without a recognisable language go first, then all but one document of
each group of near duplicates, then documents that hold benchmark items.
Secrets in the rest are masked, and what remains is packed.  Each stage works
on the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import benchmark, language_id, packing, secrets, similar
from quarry.llm.queries import tokenizer_file
from quarry.llm.storage import keep
from quarry.session import ship_code
from quarry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; those without any letter go.

    Where no document names its language there is nothing to tell languages
    by, and every text with a letter stays.
    """
    ship_code(spark)
    profiles = language_id.learn_profiles(docs.select("lang", "text"))
    if not profiles[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language_of(F.col("text"), profiles) != language_id.UNKNOWN)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles agree by 80 per cent or more."""
    groups = similar.similar_groups(docs, width=5, percent=80)
    # As a written table its size is known, and a small one is sent to the documents instead of moving them.
    copies = keep(groups.where("doc_id != component_id").select("doc_id"), "copies", release=True)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = keep(benchmark.leaked_items(docs, read_table(spark, data_dir, "benchmark")), "leaks")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    # As a written table the few findings are known to be small and go to the texts, which stay where they are.
    found = secrets.find_secrets(docs).where("is_secret").select("doc_id", "before", "value", "is_secret")
    masked = secrets.mask_secrets(docs, keep(found, "secrets"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
