"""Drawing documents that resemble a target distribution.

Texts become counts of hashed word runs. A bucket gains what it weighs more in the
target texts than in the raw ones; a document's weight is its mean gain. Gumbel noise
on the weights and a cut at the highest scores draw documents without replacement.

The hash is the CRC-32 of a feature's bytes. The distinct features of a batch are
grouped by length into matrices of bytes, and the registers of all features of one
length advance together, column by column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import text_slices
from lakeshore.operators.numbering import numbered

#: Longer features are cut into the rows of a matrix of their own.
LONG = 256


def _byte_updates() -> np.ndarray:
    """What each byte adds to a CRC-32 register: eight steps of the reversed polynomial."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> 1) ^ np.where(values & 1, np.uint32(0xEDB88320), np.uint32(0))
    return values


UPDATES = _byte_updates()

#: Bytes of words, with A-Z as a-z; 0 for those that separate words.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[:0x80] = [ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(0x80)]


def _advance(registers: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Registers after the bytes of each column, one byte for each register."""
    for column in columns:
        registers = UPDATES[(registers ^ column) & 0xFF] ^ (registers >> 8)
    return registers


def _long_register(data: np.ndarray) -> int:
    """The register after one long feature. Its bytes are laid out as a square, whose
    rows advance together from zero; as registers add up bit by bit, each row's result
    is then added to the register that has passed over that many bytes."""
    width = math.isqrt(len(data))
    head = len(data) % width
    register = int(_advance(np.full(1, 0xFFFFFFFF, np.uint32), data[:head, None])[0])
    rows = _advance(np.zeros(len(data) // width, np.uint32), data[head:].reshape(-1, width).T)
    passed = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    passed = _advance(passed.ravel(), np.zeros((width, 1), np.uint8)).reshape(4, 256).tolist()
    for row in rows.tolist():
        register = row ^ passed[0][register & 255] ^ passed[1][register >> 8 & 255] ^ passed[2][register >> 16 & 255] ^ passed[3][register >> 24]
    return register


def crc32s(features: pa.LargeBinaryArray) -> np.ndarray:
    """The CRC-32 of every feature."""
    offsets = np.frombuffer(features.buffers()[1], np.int64)[features.offset:features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    registers = np.full(len(features), 0xFFFFFFFF, np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[by_length], return_index=True)
    for length, group in zip(sizes.tolist(), np.split(by_length, first[1:]), strict=False):
        if length > LONG:
            registers[group] = [_long_register(data[offsets[i]:offsets[i + 1]]) for i in group]
        else:
            registers[group] = _advance(registers[group], data[offsets[group] + np.arange(length)[:, None]])
    return ~registers


def words_of(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words of all texts in a row, and where each text's words start, with the
    total at the end. A word is a run of ASCII letters and digits and of all characters
    beyond ASCII; A-Z count as a-z, and null as no text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = WORD_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = data != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    letters = data[inside]
    bounds = np.append(np.flatnonzero(starts[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words, np.concatenate([[0], np.cumsum(starts)])[offsets]


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the index of its text, and the
    number of words of each text."""
    words, bounds = words_of(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs, owners = [words], [owner]
    for size in range(2, min(longest, len(words)) + 1):
        number = len(words) - size + 1
        within = owner[:number] == owner[size - 1:]
        joined = pc.binary_join_element_wise(*[words.slice(i, number) for i in range(size)], pa.scalar(b" ", pa.large_binary()))
        runs.append(joined.filter(pa.array(within)))
        owners.append(owner[:number][within])
    coded = pa.concat_arrays(runs).dictionary_encode()
    hashed = (crc32s(coded.dictionary) % np.uint32(buckets)).astype(np.int64)
    return hashed[coded.indices.to_numpy()], np.concatenate(owners), np.diff(bounds)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket. Each task counts
    its own rows and sends at most one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            total += np.bincount(feature_buckets(batch["text"], longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "number"])

    counted = texts.select("text").mapInArrow(count, "bucket long, number long").groupBy("bucket").agg(F.sum("number").alias("number")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counted.bucket] = counted.number
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share
    in the raw texts, each count raised by one; whole numbers, rounded down."""
    buckets, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (all_raw + buckets) / ((float(s) + 1) * (all_target + buckets))))
                     for s, t in zip(raw, target, strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded
    down, of every document; without features the weight is 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, owner, n_words = feature_buckets(batch["text"], longest, len(gains))
            number = np.bincount(owner, minlength=batch.num_rows)
            total = np.bincount(owner, gains[found], minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(number), pa.array(total // np.maximum(number, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, from the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Features are all runs
    of 1 to ``longest`` words. Of the documents with at least ``least_words`` words,
    ``percent`` in a hundred (rounded down) with the highest scores are drawn and ranked
    from 1, ties in the order of ids; ``rank`` is null for all others. Null texts have
    no words, rows that share an id are drawn separately, null ids come first among
    ties, and without target texts all buckets are compared with an even spread. Other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    fit = F.col("n_words") >= least_words
    ordered = numbered(scored, fit.desc(), F.desc("score"), "doc_id")
    drawn = ordered.where(fit).count() * percent // 100
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that is drawn."""
    return draw_like(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
