"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors become whole numbers and are cut into equal parts. The codebook of each part
position is refined by rounds of assigning all parts and averaging, in exact integer
arithmetic, so the result does not depend on how the rows are distributed.

Rows are taken some thousands at a time, without a shuffle. For each part position they
are sorted along a Hilbert curve and cut into flat blocks, each with the box that holds
its parts and their sum. An entry that is further from a box at its nearest than another
is at its furthest is nobody's choice there; where one entry remains, the block's sum is
all that a round needs, and otherwise a small kernel compares the few that remain.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

#: Values of a block, and of the largest intermediate array of a kernel.
BLOCK_VALUES, KERNEL_VALUES = 512, 1 << 20
#: One row for each block. The first block of a batch also carries the batch's ids and labels.
BLOCK_SCHEMA = "part int, size int, place binary, value binary, low binary, high binary, total binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of points with ``bits`` bits for each coordinate,
    by the transposed form of Skilling (2004). All bits together must fit 64."""
    axes = points.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for axis in axes:
            is_set = (axis >> np.uint64(bit)) & one == one
            swapped = np.where(is_set, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swapped)
            axis ^= swapped
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turned = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= turned
    keys = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << one) | ((axis >> np.uint64(bit)) & one)
    return keys


def whole_parts(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, cut into parts: rows by parts by width.
    A last part that is too short ends in zeros. Numbers are held within a bound that
    keeps the squared distance of two vectors within 64 bits."""
    rows, length = vectors.shape
    width = -(-length // parts)
    bound = math.isqrt((1 << 62) // (width * parts)) // 2
    values = np.zeros((rows, parts * width), np.int64)
    values[:, :length] = np.clip(np.floor(vectors.astype(np.float64) * scale), -bound, bound)
    return values.reshape(rows, parts, width)


def _blocks(values: np.ndarray) -> Iterator[dict]:
    """The flat blocks of one part position, in the order of a Hilbert curve."""
    rows, width = values.shape
    seen = values[:, :63]
    bits = min(16, 63 // seen.shape[1])
    low, high = seen.min(0), seen.max(0)
    scaled = (seen - low) * float((1 << bits) - 1) / np.maximum(high - low, 1)
    order = np.argsort(hilbert_keys(scaled, bits), kind="stable").astype(np.int32)
    height = max(4, BLOCK_VALUES // width)
    for at in range(0, rows, height):
        place = order[at:at + height]
        block = values[place]
        filled = np.concatenate([block, np.repeat(block[-1:], height - len(block), axis=0)])
        yield {"size": len(place), "place": np.resize(place, height).tobytes(), "value": filled.astype(np.int32).tobytes(),
               "low": block.min(0).tobytes(), "high": block.max(0).tobytes(), "total": block.sum(0).tobytes()}


def block_table(rows: DataFrame, parts: int, scale: int) -> DataFrame:
    """The blocks of all rows, which have ``vec_id``, ``label`` and ``vector``."""
    ids, labels = (rows.schema[name].dataType.simpleString() for name in ("vec_id", "label"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            values = whole_parts(flat.reshape(batch.num_rows, -1), parts, scale)
            blocks = [{"part": part} | block for part in range(parts) for block in _blocks(values[:, part])]
            made = pa.RecordBatch.from_pylist(blocks, pa.schema(
                [(n, pa.int32()) for n in ("part", "size")] + [(n, pa.binary()) for n in ("place", "value", "low", "high", "total")]))
            bounds = pa.array([0] + [batch.num_rows] * len(blocks), pa.int32())
            nothing = pa.array([False] + [True] * (len(blocks) - 1))
            heads = [pa.ListArray.from_arrays(bounds, batch[name], mask=nothing) for name in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*heads, *made.columns], ["ids", "labels", *made.schema.names])

    return rows.select("vec_id", "label", "vector").mapInArrow(cut, f"ids array<{ids}>, labels array<{labels}>, {BLOCK_SCHEMA}")


class _Blocks:
    """The blocks of one batch as arrays."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        def read(name: str, dtype: type, *shape: int) -> np.ndarray:
            return np.frombuffer(b"".join(batch[name].to_pylist()), dtype).reshape(batch.num_rows, *shape)

        self.part, self.size = batch["part"].to_numpy(), batch["size"].to_numpy()
        self.place, self.value = read("place", np.int32, -1), read("value", np.int32, -1, width)
        self.low, self.high, self.total = (read(name, np.int64, width) for name in ("low", "high", "total"))

    def shortlists(self, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks with equally long shortlists, and the entries on each, ascending."""
        entries = books[self.part]
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
        furthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(-1)
        listed = nearest <= furthest.min(1, keepdims=True)
        lengths = listed.sum(1)
        for length in np.unique(lengths):
            blocks = np.flatnonzero(lengths == length)
            step = max(1, KERNEL_VALUES // (self.value[0].size * int(length)))
            for at in range(0, len(blocks), step):
                some = blocks[at:at + step]
                yield some, np.nonzero(listed[some])[1].reshape(len(some), length)

    def nearest(self, blocks: np.ndarray, entries: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the given entries, ties to the lower, and its squared distance."""
        apart = self.value[blocks][:, :, None] - books[self.part[blocks][:, None], entries][:, None]
        squares = np.einsum("brew,brew->bre", apart, apart)
        best = squares.argmin(-1)
        return np.take_along_axis(entries, best, 1), np.take_along_axis(squares, best[..., None], 2)[..., 0]


def refine(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the
    parts nearest to it, or stays if there are none. Each task sends one sum for each
    number of the codebooks."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, numbers = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            read = _Blocks(batch, width)
            for some, listed in read.shortlists(books) if batch.num_rows else ():
                part = read.part[some]
                if listed.shape[1] == 1:
                    np.add.at(totals, (part, listed[:, 0]), read.total[some])
                    np.add.at(numbers, (part, listed[:, 0]), read.size[some])
                    continue
                inside = np.arange(read.value.shape[1]) < read.size[some][:, None]
                chosen = (part[:, None] * entries + read.nearest(some, listed, books)[0])[inside]
                numbers += np.bincount(chosen, minlength=parts * entries).reshape(numbers.shape)
                for place, column in enumerate(read.value[some][inside].T):
                    totals[..., place] += np.bincount(chosen, column, parts * entries).astype(np.int64).reshape(numbers.shape)
        at = np.arange(books.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()), pa.array(np.repeat(numbers, width))], ["at", "total", "number"])

    found = blocks.mapInArrow(add, "at long, total long, number long").groupBy("at").agg(
        F.sum("total").alias("total"), F.sum("number").alias("number")).where("number > 0").toPandas()
    refined = books.ravel().copy()
    refined[found["at"]] = found.total // found.number
    return refined.reshape(books.shape)


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every row of the blocks, whose
    stored order keeps the blocks of each batch together."""
    ids, labels = (blocks.schema[name].dataType.elementType.simpleString() for name in ("ids", "labels"))

    def finished(head: tuple[pa.Array, pa.Array], codes: np.ndarray, errors: np.ndarray) -> pa.RecordBatch:
        digits, length = codes.tobytes().hex(), 2 * codes.shape[1]
        return pa.RecordBatch.from_arrays(
            [*head, pa.array([digits[i:i + length] for i in range(0, len(digits), length)], pa.string()), pa.array(errors)],
            ["vec_id", "label", "code", "error"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None
        for batch in batches:
            if not batch.num_rows:
                continue
            read = _Blocks(batch, books.shape[2])
            index, squares = np.zeros(read.place.shape, np.uint8), np.zeros(read.place.shape, np.int64)
            for some, listed in read.shortlists(books):
                index[some], squares[some] = read.nearest(some, listed, books)
            heads = np.flatnonzero(batch["ids"].is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip([0, *heads], [*heads, batch.num_rows], strict=True):
                if start in heads and end > start:
                    if open_rows:
                        yield finished(*open_rows)
                    head = tuple(batch[name][int(start)].values for name in ("ids", "labels"))
                    open_rows = head, np.zeros((len(head[0]), len(books)), np.uint8), np.zeros(len(head[0]), np.int64)
                for block in range(start, end):
                    place = read.place[block, :read.size[block]]
                    open_rows[1][place, read.part[block]] = index[block, :len(place)]
                    open_rows[2][place] += squares[block, :len(place)]
        if open_rows:
            yield finished(*open_rows)

    return blocks.mapInArrow(assign, f"vec_id {ids}, label {labels}, code string, error long")


def compress(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector, and the codebooks
    (parts by entries by numbers).

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The codebooks start as the parts of the ``entries`` (at most 256) vectors
    with the smallest ids, fewer if there are fewer. ``code`` has two hexadecimal digits
    for each part; ``error`` is the squared distance between a vector's whole numbers
    and those its code stands for. Vectors that are null or empty, hold a null or
    non-finite component, or differ in length from the one with the smallest id are
    dropped. Repeated rows are vectors of their own.
    """
    checkpoint_root(embeddings.sparkSession)
    usable = embeddings.where("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = usable.select("vec_id", "label", F.col("embedding").alias("vector"))
    order = F.col("vec_id").asc_nulls_last(), "vector"
    first = [row.vector for row in rows.orderBy(*order).limit(entries).collect()]
    length = len(first[0]) if first else 1
    rows = rows.where(F.size("vector") == length)
    if any(len(vector) != length for vector in first):
        first = [row.vector for row in rows.orderBy(*order).limit(entries).collect()]
    books = whole_parts(np.array(first, np.float64).reshape(-1, length), parts, scale).transpose(1, 0, 2).copy()
    blocks = block_table(rows, parts, scale).checkpoint()
    for _ in range(rounds if first else 0):
        refined = refine(blocks, books)
        if (refined == books).all():
            break  # further rounds change nothing
        books = refined
    return encode(blocks, books), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector of the embeddings table, the error of all vectors
    with its label, and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, coded.label.eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
