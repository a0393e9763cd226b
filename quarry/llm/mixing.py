"""Mix the sources of a corpus to target weights.

Every source gets a share of the wanted words by its weight.  A document's
place in its source is a random draw hashed from its id, so a mix is the same
on every run and for every layout of the rows.  A source first gives as many
whole passes over its documents as its target holds; the rest is cut from the
front of the random order, to the word.

The order is never sorted in one task: draws are uniform, so equal ranges of
them hold about equally many documents however large the source, and only the
ranges' totals are summed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.random import uniform
from quarry.llm.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
_RANGE_ROWS = 5_000  # documents in one range of draws


def source_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, where no share exceeds ``most`` times the source's size.

    What a full source cannot take is shared among the others, again by
    weight.  When all are full the rest of ``total`` is left.
    """
    targets, left = [0.0] * len(sizes), float(total)
    free = [i for i, weight in enumerate(weights) if weight > 0]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if unit * weights[i] <= most * sizes[i]]
    return targets


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], share: float = 1.5, most: float = 2.0, seed: int = 17,
                max_sources: int = 100_000, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix takes, repeats counted.

    The mix holds ``share`` times the words of ``docs``.  Returns doc_id, size
    (words of the text), source_size, target (words wanted from its source)
    and taken.  The words taken from a source are its target, rounded; the one
    document that the cut meets gives only its first words.  No document is
    taken more than ``most`` times, rounded up.

    A null text has no words.  A source without a weight gives nothing; null
    is a source like others.  Rows that repeat an id are documents of their
    own.  An empty table gives none.  Weights are held by the driver, so
    there may be ``max_sources`` sources at most, more are an error.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = keep(docs.select(F.col(id_col).alias("doc_id"), words.alias("size"), F.col(source_col).alias("source")), "sized-documents")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(max_sources + 1).collect()
    if len(sources) > max_sources:
        raise ValueError(f"more than {max_sources} sources; join those that share a weight first")
    total = share * sum(r["size"] for r in sources)
    targets = source_targets([r["size"] for r in sources], [weights.get(r["source"], 0) for r in sources], total, most)
    plan = []
    for number, (row, target) in enumerate(zip(sources, targets)):
        passes, rest = divmod(round(target), row["size"]) if row["size"] else (0, 0)
        plan.append((number, row["source"], row["size"], target, passes, rest, -(-row["n"] // _RANGE_ROWS)))
    plan = F.broadcast(spark.createDataFrame(
        plan, "number int, name string, source_size long, target double, passes long, rest long, ranges long"))

    drawn = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("draw", uniform(seed, F.col("doc_id"))) \
                 .withColumn("range", F.floor(F.col("draw") * F.col("ranges")))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = drawn.groupBy("number", "range").agg(F.sum("size").alias("words")) \
                  .select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("skipped"))
    ahead = Window.partitionBy("number", "range").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("skipped") + F.coalesce(F.sum("size").over(ahead), F.lit(0))
    cut = F.greatest(F.lit(0), F.least("size", F.col("rest") - before))
    return drawn.join(ranges, ["number", "range"]).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + cut).alias("taken"))
