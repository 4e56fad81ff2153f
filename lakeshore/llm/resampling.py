"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over target texts,
which are labelled as good, and one over all raw texts. A document's importance is
the ratio of its likelihoods under the two. Adding Gumbel noise to the logarithms
and keeping the largest k draws k documents without replacement, in proportion to
their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import text_slices
from lakeshore.llm.word_hashes import mixed, word_hashes
from lakeshore.session import checkpoint_root

BUCKETS = 1 << 16
#: Bytes of text that are cut into n-grams at a time.
TEXT_AT_ONCE = 1 << 19
#: Labelled rows that the target model and the cut are fitted on, at most.
MAX_LABELLED = 20_000


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word pairs, and the index of the text of each.

    Punctuation counts as words of its own; letters keep their case. A word straight
    after itself makes one pair, whatever the word, since such runs mark poor text.
    """
    texts = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([!-/:-@\[-`{-~]+)", r" \1 ")
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pairs[words[:-1] == words[1:]] = 0
    within = owner[1:] == owner[:-1]
    buckets = np.concatenate([words, pairs[within]]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([owner, owner[1:][within]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches, size=TEXT_AT_ONCE):
        buckets, owner = hashed_ngrams(batch["text"])
        raw += np.bincount(buckets, minlength=BUCKETS)
        chosen = batch["is_target"].to_numpy(zero_copy_only=False).astype(bool)
        target += np.bincount(buckets[chosen[owner]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def fit(docs: DataFrame) -> np.ndarray:
    """Log ratio, target over raw, of every bucket, from rows of ``text`` and
    ``is_target``. Each task counts its own rows and sends one row per bucket."""
    counts = (docs.select("text", "is_target").mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts.bucket], target[counts.bucket] = counts.raw + 1, counts.target + 1
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def score(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``log_ratio`` (mean per n-gram) and ``n_ngrams`` of every row.

    A text without words scores as the worst n-gram there is.
    """
    worst = float(ratios.min())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=TEXT_AT_ONCE):
            buckets, owner = hashed_ngrams(batch["text"])
            number = np.bincount(owner, minlength=batch.num_rows)
            total = np.bincount(owner, ratios[buckets], minlength=batch.num_rows)
            mean = np.where(number > 0, total / np.maximum(number, 1), worst)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(mean), pa.array(number)],
                                             ["doc_id", "log_ratio", "n_ngrams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, log_ratio double, n_ngrams long")


def labelled_sample(labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``is_good`` and ``is_held_out`` of up to ``max_rows`` labelled
    documents, chosen by the hash of their id. Good ones have quality 1 and are not
    toxic; toxic ones of quality 1 are left out. One half of each class is held out."""
    usable = labels.where("quality = 0 or (quality = 1 and coalesce(toxic, 0) = 0)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    return usable.orderBy(order, "doc_id").limit(max_rows).select(
        "doc_id", (F.col("quality") == 1).alias("is_good"), (F.pmod(order, F.lit(2)) == 1).alias("is_held_out"))


def best_cut(good: np.ndarray, poor: np.ndarray) -> float:
    """The score that separates held-out good from poor documents with the best
    balanced accuracy, half-way between its neighbours. Without poor ones, or good
    ones, there is nothing to tell apart and the cut is below every score."""
    if not len(good) or not len(poor):
        return float("-inf")
    cuts = np.concatenate([[-np.inf], np.unique(np.concatenate([good, poor]))])
    kept = 1 - np.searchsorted(np.sort(good), cuts, side="right") / len(good)
    dropped = np.searchsorted(np.sort(poor), cuts, side="right") / len(poor)
    at = int(np.argmax(kept + dropped))
    return float((cuts[at] + cuts[at + 1]) / 2) if 0 < at < len(cuts) - 1 else float(cuts[at])


def gumbel_key(log_ratio: Column, doc_id: Column, seed: int, length: int) -> Column:
    """Logarithm of the importance of a text of ``length`` such n-grams, plus Gumbel noise
    that depends on id and seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return log_ratio * length - F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, key: str, k: int, bins: int = 1000, few: int = 10_000) -> float:
    """The k-th largest value of a column, found by counting in ever finer bins."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while True:
        inside = rows.where(F.col(key).between(low, high))
        width = (high - low) / bins
        if inside.count() <= few or low + width <= low:
            values = sorted((row[0] for row in inside.groupBy(key).count().orderBy(F.desc(key)).limit(few).select(
                F.struct(key, "count")).collect()), reverse=True)
            for value, number in values:
                if k <= number:
                    return value
                k -= number
            return low
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(bins - 1))
        stretches = inside.groupBy(place.alias("place")).agg(F.count("*").alias("number"), F.min(key).alias("low"), F.max(key).alias("high"))
        for row in sorted(stretches.collect(), reverse=True):
            if k <= row.number:
                low, high = row.low, row.high
                break
            k -= row.number


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0, length: int = 500) -> DataFrame:
    """``doc_id``, ``log_ratio`` and ``sample_key`` of the documents drawn.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. The raw model counts all documents; the target model counts the good
    ones of ``labelled_sample``. ``k`` defaults to the number of documents whose
    ratio passes the cut that separates held-out labelled ones. Every document weighs
    as much as one of ``length`` n-grams, so long ones have no advantage. Null and
    empty texts get the lowest ratio. Rows with equal keys, such as repeated rows,
    are drawn together. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = labelled_sample(labels).checkpoint()  # bounded by max_rows, so it may be broadcast
    targets = known.where("is_good and not is_held_out").select("doc_id", F.lit(True).alias("is_target"))
    ratios = fit(docs.join(F.broadcast(targets), "doc_id", "left").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target")))
    scores = score(docs, ratios).checkpoint()
    if k is None:
        held_out = scores.join(F.broadcast(known.where("is_held_out")), "doc_id").select("log_ratio", "is_good").toPandas()
        cut = best_cut(held_out.log_ratio[held_out.is_good].to_numpy(), held_out.log_ratio[~held_out.is_good].to_numpy())
        k = scores.where(F.col("log_ratio") > cut).count()
    keyed = scores.select("doc_id", "log_ratio", gumbel_key(F.col("log_ratio"), F.col("doc_id"), seed, length).alias("sample_key"))
    if k <= 0:
        return keyed.where(F.lit(False))
    return keyed.where(F.col("sample_key") >= kth_largest(keyed, "sample_key", k))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by quality, with their log ratio and sampling key."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
