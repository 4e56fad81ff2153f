"""Secrets in text: fixed patterns for known forms, and character Markov models
for random strings that no pattern names.

Two first-order character models, one of random strings and one of ordinary
identifiers and words, are trained from labelled samples. A long unbroken
string counts as a secret when its log-likelihood ratio per character favours
the random model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.spans import SPAN_TYPE, located, match_texts

#: A key word, an assignment sign and a value; the value must have MIN_VALUE characters.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 8
#: Cloud access key ids of 16 characters or more, and runs of 32 or more hexadecimal digits.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

CODES = 128


def random_samples(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Random strings for training: digests in hexadecimal, base64 and base32-like
    upper-case form, each a third of ``rows``."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    form = F.col("id") % 3
    return spark.range(rows).select(
        F.when(form == 0, digest).when(form == 1, F.regexp_replace(coded, "=", ""))
        .otherwise(F.upper(F.regexp_replace(coded, "[+/=]", ""))).alias("value"),
        F.lit(True).alias("is_random"))


def ordinary_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words and identifiers of all documents that hold no pattern-matched secret.
    Copies of a text count once, so no group of them outweighs the others."""
    clean = docs.where(~F.col(text).rlike(f"{ASSIGN}|{ACCESS}|{HEX}"))
    words = F.array_distinct(match_texts(F.col(text), "[A-Za-z0-9+/_=-]{5,}"))
    forms = F.explode(F.concat(words, F.transform(words, F.upper)))  # constants are written in capitals
    return clean.select(text).distinct().select(forms.alias("value"), F.lit(False).alias("is_random"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of neighbouring
    ASCII characters, from rows of ``value`` and ``is_random``.

    Counts get one added, so unseen pairs stay finite. The table has
    ``CODES * CODES`` entries whatever the number of samples.
    """
    chars = F.split("value", "")
    pairs = F.zip_with(chars, F.slice(chars, F.lit(2), F.size(chars)), lambda a, b: F.ascii(a) * CODES + F.ascii(b))
    # Words repeat, so they are counted before they are taken apart.
    values = samples.where(F.length("value") > 1).groupBy("is_random", "value").agg(F.count("*").alias("times"))
    counted = (values.select("is_random", "times", F.explode(pairs).alias("pair"))
               .where(F.col("pair").between(0, CODES * CODES - 1))
               .groupBy("is_random", "pair").agg(F.sum("times").alias("times")).collect())
    tables = {kind: [1.0] * (CODES * CODES) for kind in (True, False)}
    for row in counted:
        tables[row.is_random][row.pair] += row.times
    ratio = []
    for first in range(CODES):
        rows = {kind: table[first * CODES:(first + 1) * CODES] for kind, table in tables.items()}
        totals = {kind: sum(row) for kind, row in rows.items()}
        ratio += [math.log(a / totals[True]) - math.log(b / totals[False])
                  for a, b in zip(rows[True], rows[False], strict=True)]
    return ratio


def mean_ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of an ASCII string."""
    table = F.split(F.lit(",".join(map(repr, model))), ",").cast("array<double>")  # folded into one constant
    chars = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    total = F.aggregate(
        chars, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(c.alias("last"), F.when(
            (s["last"] > 0) & (c > 0), s["sum"] + F.get(table, s["last"] * CODES + c)).otherwise(s["sum"]).alias("sum")))
    return total["sum"] / F.greatest(F.length(value) - 1, F.lit(1))


def scan(docs: DataFrame, model: list[float], text: str = "text", min_ratio: float = 0.8) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of ``(start, rank, end, kind)``
    sorted by start, then kind in the order of ``KINDS`` (``rank`` is its index).

    Positions count code points and ends are exclusive. Pattern matches always
    stay; a random string is added where it touches none of them and its mean
    log-likelihood ratio is at least ``min_ratio``. A null or empty text has an
    empty array. Other columns pass through; columns named ``secrets`` or
    starting with ``_found_`` or ``_spans_`` are replaced or dropped.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE), strict=True))
    found = docs.withColumns({f"_found_{kind}": match_texts(body, pattern) for kind, pattern in patterns.items()})
    spans = found.withColumns({
        f"_spans_{kind}": located(body, pattern, F.col(f"_found_{kind}")) for kind, pattern in patterns.items()})
    spans = spans.withColumn("_spans_assign", F.filter(
        "_spans_assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_VALUE))
    base = F.concat(*(F.col(f"_spans_{kind}") for kind in KINDS[:3])).cast(SPAN_TYPE)
    spans = spans.withColumn("_spans_random", F.filter("_spans_random", lambda s: ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & (mean_ratio(s["value"], model) >= min_ratio)))

    def named(kind: str) -> Column:
        return F.transform(f"_spans_{kind}", lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    ordered = F.sort_array(F.concat(*(named(kind) for kind in KINDS)))
    work = [f"_{part}_{kind}" for part in ("found", "spans") for kind in KINDS]
    return spans.withColumn("secrets", ordered).drop(*work)


def span_list(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: the number of each pattern kind, a digest of the
    pattern-matched spans, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(ordinary_samples(docs).unionByName(random_samples(spark)))
    found = scan(docs, model)
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
