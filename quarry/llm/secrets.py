"""Find credentials in texts and remove false alarms with a random forest.

Candidates are long runs of key-like characters with a digit, and all values
assigned to a secret's name, whatever their length and characters.  Each is
described by its length, how often its characters change kind, how much of it
reads like the words around it, whether it stands in a path, what the words
before it say, and whether it is assigned or has a known format.  A forest trained from labelled findings decides.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import keep
from quarry.llm.text import find_words, slices
from quarry.session import ship_code

LEAST = 16  # characters of a candidate that is not assigned to a secret's name
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_\-]{%d,}={0,2}" % LEAST)
#: A secret's name and what stands between it and its value, save for a quote.
ASSIGNMENT = (r"""(?:token|secret|passw|pwd|passphrase|api.?key|access.?key|private.?key|credential|auth(?!or(?!iz)))[\w-]{0,40}+["'`]?"""
              r"""\s{0,9}(?::=|=>|[:=])\s{0,9}(?:(?:bearer|basic)\s{1,9})?""")
ASSIGNED = re.compile((ASSIGNMENT + r"""(?:"((?:[^"\\\n]++|\\.)++)"|'((?:[^'\\\n]++|\\.)++)'|["'`]?([^\s"'`]\S*+))""").encode(), re.I)
PLACEHOLDER = r"(?i)^(?:none|null|nil|true|false|yes|no|required|optional|string|undefined|x+|[*.\-_=]+|\$\{.*\}|\$[A-Z_]+|<.*>|\{\{.*\}\})$"
SECRET_WORDS = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth", re.I)
OTHER_WORDS = re.compile(r"commit|sha|md5|hash|checksum|uuid|isbn|iban|phone|card|order|invoice|version", re.I)
FEATURES = ["length", "changes", "digits", "familiar", "in_path", "secret_near", "other_near", "symbols", "assigned", "known_format"]
FINDINGS = "doc_id long, value string, before string, " + ", ".join(f"{name} double" for name in FEATURES)
#: Formats that leave no doubt: access key ids, repository, chat and payment tokens.
KNOWN_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,})$"
MASK = "[SECRET]"
_BLOCKS = 1 << 17  # most rows, of 64 marks each, that tell which documents may hold a secret
ASSIGNED_END = re.compile(f"""(?:{ASSIGNMENT}|key["']?\\s*[:=]\\s*)["'`]?$""", re.I)


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(value: str, before: str, around: str) -> list[float]:
    """The features of one candidate, given the text before it and a longer piece around it."""
    kinds = [_kind(c) for c in value]
    small, words = value.lower(), around.lower()
    groups = [small[i:i + 4] for i in range(len(small) - 3)]
    known = sum(g in words for g in groups) / max(1, len(groups))
    return [float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1), kinds.count(2) / len(value), known,
            float("/" in value or before.endswith("/")), float(bool(SECRET_WORDS.search(before))), float(bool(OTHER_WORDS.search(before))),
            kinds.count(3) / len(value), float(bool(ASSIGNED_END.search(before))) * (1 + before.endswith(("\"", "'", "`"))), float(bool(re.match(KNOWN_FORMATS, value)))]


def _assigned(text: bytes):
    """Where each value stands that is assigned to a secret's name."""
    for found in ASSIGNED.finditer(text):
        a, b = found.span(found.lastindex)
        if found.lastindex == 3:  # not in quotes
            b = a + len(text[a:b].rstrip(b"\"'`,;.)]}>"))
        if b > a:
            yield a, b


def _places(data: np.ndarray, offsets: np.ndarray):
    """(text, start, end) of every candidate in a slice of texts."""
    body, covered = data.tobytes(), {}
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        covered[row] = [(begin + a, begin + b) for a, b in _assigned(body[begin:end])]
        yield from ((row, a, b) for a, b in covered[row])
    words = find_words(data, offsets, lower=False)
    digits = np.cumsum(np.append(0, (data >= 48) & (data <= 57)))
    likely = np.flatnonzero((words.ends - words.starts >= LEAST) & (digits[words.ends] > digits[words.starts]))
    for k, row in zip(likely.tolist(), (np.searchsorted(words.first, likely, side="right") - 1).tolist()):
        for found in CANDIDATE.finditer(body, int(words.starts[k]), int(words.ends[k])):
            a, b = found.span()
            if digits[b] > digits[a]:
                i = bisect_right(covered[row], (a, len(body))) - 1
                if i < 0 or covered[row][i][1] < b:
                    yield row, a, b


def _candidates(batches):
    for batch in batches:
        ids, rows = batch.column(0).to_pylist(), []
        for lo, _, data, offsets in slices(batch.column(1)):
            for row, a, b in _places(data, offsets):
                value, left, right = (data[i:j].tobytes().decode("utf-8", "ignore") for i, j in (
                    (a, b), (max(int(offsets[row]), a - 1000), a), (b, min(int(offsets[row + 1]), b + 1000))))
                rows.append((ids[lo + row], value, left[-40:], *describe(value, left[-40:], left + " " + right)))
        if rows:
            columns = list(zip(*rows))
            types = [pa.int64(), pa.string(), pa.string()] + [pa.float64()] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "value", "before", *FEATURES])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate of every whole text with its features; null texts have none."""
    ship_code(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_candidates, FINDINGS)


def rule_label() -> Column:
    """Label findings where no reviewed ones exist.

    Known formats are secrets, and so are values assigned to a secret's name
    unless they are a placeholder, a call, a sentence or, without quotes, a
    plain word.  A value without letters is one only as a password.
    """
    value, before = F.col("value"), F.col("before")
    quoted = before.rlike("[\"'`]$")
    assigned = before.rlike("(?i)" + ASSIGNED_END.pattern)
    plain = value.rlike(PLACEHOLDER) | value.rlike(r"(?:\S+\s+){6}") | ~quoted & (
        value.rlike(r"^[A-Za-z_][\w.]*[(\[]") | ~value.rlike(r"[^A-Za-z]|[a-z][A-Z]|.{16}"))
    return (value.rlike(KNOWN_FORMATS) | assigned & ~plain & (value.rlike(r"\p{L}") | before.rlike("(?i)passw|pwd|passphrase"))).cast("double")


def classify(findings: DataFrame, labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20, seed: int = 5) -> DataFrame:
    """Add ``probability`` of being a secret to findings, from a forest trained on ``labelled``.

    ``labelled`` has the features and a ``label`` of 0 or 1.  The forest is
    fitted on at most half of ``sample_rows`` of each label, taken by a hash of
    the value and weighted by the rows they stand for, so that a rare label is
    always there.  Labels that are all alike leave nothing to learn and are the
    answer.
    """
    rows = labelled.where("label is not null")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return findings.withColumn("probability", F.lit(float(next(iter(counts), 0.0))))
    most = max(1, sample_rows // 2)
    sample = reduce(DataFrame.unionByName, [
        rows.where(F.col("label") == label).orderBy(F.xxhash64("value", "doc_id"), "before").limit(most)
            .select(*FEATURES, "label", F.lit(max(1.0, n / most)).alias("_weight")) for label, n in sorted(counts.items())])
    sample = keep(sample, "labelled-findings")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", weightCol="_weight", numTrees=trees, maxDepth=6, seed=seed,
                                    predictionCol="_prediction", probabilityCol="_probability", rawPredictionCol="_raw")
    scored = forest.fit(assemble.transform(sample)).transform(assemble.transform(findings))
    return scored.withColumn("probability", vector_to_array("_probability")[1]).drop("_features", "_prediction", "_probability", "_raw")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates with their features, ``probability`` and ``is_secret``.

    Without ``labelled`` findings, the corpus's own are labelled by rule.
    Rows that repeat are searched each; an empty table gives no findings.
    """
    found = keep(candidates(docs, id_col, text_col), "findings")
    scored = classify(found, labelled if labelled is not None else found.withColumn("label", rule_label()))
    return scored.withColumn("is_secret", F.col("probability") >= 0.5)


def _may_be_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``_listed``: true where ``ids`` has the doc_id, and for a few others.

    The ids are marked by hash in a table of bounded size, which goes to the documents however many ids there are.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * _BLOCKS))
    block, bit = F.shiftright(slot, 6).alias("_block"), F.pmod(slot, F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = ids.groupBy(block).agg(F.bit_or(mark).alias("_marks"))
    return docs.select("*", block).join(F.broadcast(marks), "_block", "left") \
               .withColumn("_listed", F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False)))


def mask_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret of their ``text`` replaced by a mark; all rows and columns stay.

    A short secret may also be a common word, so it is replaced only where it
    is assigned to the same name.  Longer ones go first, as they may hold others.
    Only documents that may hold a secret are moved to their findings; the
    others, nearly all, stay where they are.
    """
    name = F.when(F.length("value") < LEAST, F.regexp_extract("before", r"""[\w-]*["'`]?\s*(?::=|=>|[:=])\s*(?:\w+\s+)?["'`]?$""", 0)).otherwise("")
    secret = F.struct(F.length("value").alias("length"), name.alias("name"), F.col("value"))
    found = findings.where("is_secret")
    values = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(secret), asc=False).alias("_secrets"))
    masked = F.aggregate("_secrets", F.col("text"), lambda text, s: F.replace(text, F.concat(s["name"], s["value"]), F.concat(s["name"], F.lit(MASK))))
    marked = _may_be_in(docs, found.select("doc_id"))
    moved = marked.where("_listed").join(values, "doc_id", "left").withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked))
    return marked.where("not _listed").select(*docs.columns).unionByName(moved.select(*docs.columns))
