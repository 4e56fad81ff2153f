"""Near-duplicate vectors by lattice hashing.

A random projection takes a vector to a few blocks of eight dimensions, and each
block is decoded to the nearest point of the E8 lattice, the densest packing there.
The points together name a cell. Several tables use projections of their own, and a
vector also enters the nearest neighbouring cells. Vectors that meet in a cell are
compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.word_hashes import mixed
from lakeshore.operators.graph import connected_components
from lakeshore.session import checkpoint_root

#: Tables, lattice blocks of a cell, and cells that a vector enters in each table.
TABLES, BLOCKS, PROBES = 8, 2, 4
#: Projected distance, in lattice units, of unit vectors one apart.
SCALE = 1.5
#: Vectors of a cell that are compared as one matrix; larger cells are cut into blocks.
CELL_BLOCK = 512


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to neighbouring cells."""
    pairs = []
    for (i, j), signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        pairs.append(np.zeros(8))
        pairs[-1][[i, j]] = signs
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(pairs + halves)


NEIGHBOURS = _minimal_vectors()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: rounded, and where the sum is odd,
    the coordinate with the largest error rounded the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd = np.flatnonzero(rounded.sum(-1) % 2)
    worst = np.abs(error[odd]).argmax(-1)
    rounded[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return rounded


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row: integers or halves, with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(-1) < ((points - whole) ** 2).sum(-1)
    return np.where(nearer[:, None], half, whole)


def cells(vectors: np.ndarray, labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Codes of the cells that each unit vector enters: ``TABLES * PROBES`` columns."""
    n, dimensions = vectors.shape
    random = np.random.default_rng(seed)
    columns = []
    for table in range(TABLES):
        projection = random.standard_normal((dimensions, BLOCKS * 8)) * SCALE / np.sqrt(8)
        projected = (vectors @ projection).reshape(n * BLOCKS, 8)
        home = nearest_points(projected)
        gains = (projected - home) @ NEIGHBOURS.T  # the larger, the nearer is the neighbouring cell
        codes = mixed(labels.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))

        def code(points: np.ndarray, codes: np.ndarray = codes) -> np.ndarray:
            for column in (points.reshape(n, BLOCKS * 8) * 2).astype(np.int64).view(np.uint64).T:
                codes = mixed(codes * np.uint64(0x9E3779B97F4A7C15) + column)
            return codes

        columns.append(code(home))
        gains = gains.reshape(n, BLOCKS * len(NEIGHBOURS))
        for best in np.argpartition(-gains, PROBES - 1, axis=1)[:, :PROBES - 1].T:
            moved = home.reshape(n, BLOCKS, 8).copy()
            moved[np.arange(n), best // len(NEIGHBOURS)] += NEIGHBOURS[best % len(NEIGHBOURS)]
            columns.append(code(moved))
    return np.stack(columns, axis=1).view(np.int64)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The usable vectors of each batch, scaled to length one, with their cells."""
    for batch in batches:
        frame = batch.to_pandas()
        # One length at a time, so that each makes a matrix; lengths never share a cell.
        for size, rows in frame.groupby(frame.embedding.map(len)):
            vectors = np.stack(rows.embedding.to_numpy()).astype(np.float64)
            with np.errstate(all="ignore"):
                peaks = np.abs(vectors).max(1, initial=0, keepdims=True)  # keeps tiny and huge values in range
                vectors = vectors / peaks
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            usable = np.isfinite(vectors).all(1) & (peaks[:, 0] > 0) & np.isfinite(peaks[:, 0])
            if size and usable.any():
                vectors, rows = vectors[usable], rows[usable]
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "row": rows.row.to_numpy(), "vector": list(vectors),
                    "cells": list(cells(vectors, rows.label.to_numpy(np.int64)))}), preserve_index=False)


def _linked(vectors: np.ndarray, codes: np.ndarray, blocks: np.ndarray, cell: int, one_block: bool,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a cell: links counted here, and a row linked to it through this cell.

    A pair that meets in several cells is counted in the one with the smallest code.
    """
    near = vectors @ vectors.T >= threshold
    np.fill_diagonal(near, False)
    if not one_block:
        near &= blocks[:, None] != blocks[None, :]
    root = np.arange(len(vectors))
    while True:
        reached = np.minimum(root, np.where(near, root[None, :], len(root)).min(1))
        reached = np.minimum(reached, reached[reached])
        if (reached == root).all():
            break
        root = reached
    first, second = np.nonzero(np.triu(near))
    links = np.zeros(len(vectors), np.int64)
    for at in range(0, len(first), 20_000):
        a, b = first[at:at + 20_000], second[at:at + 20_000]
        common = (codes[a][:, :, None] == codes[b][:, None, :]).any(2)
        here = np.where(common, codes[a], np.iinfo(np.int64).max).min(1) == cell
        links += np.bincount(a[here], minlength=len(links)) + np.bincount(b[here], minlength=len(links))
    return links, root


def near_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of
    ``embeddings``, which has ``vec_id``, ``embedding`` and ``label``.

    Rows link when their labels are equal and not null and the cosine of their
    vectors, in double precision, is at least ``threshold``. Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths. ``component_id`` is the smallest ``vec_id``
    reachable by links; ``kept`` marks the row that has it. Repeated rows are
    vectors of their own that link with each other. Other columns are ignored.

    A cell is compared as matrices of at most two blocks, which return counts and
    one connection for each vector instead of pairs, so a large group stays small.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = embeddings.select("vec_id", "embedding", "label", F.monotonically_increasing_id().alias("row")).checkpoint()
    whole = rows.where("label is not null and embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)")
    entries = whole.select("row", "label", F.col("embedding").cast("array<double>")).mapInArrow(
        _entries, "row long, vector array<double>, cells array<long>").checkpoint()

    met = entries.select("row", F.explode(F.array_distinct("cells")).alias("cell"))
    crowded = met.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / CELL_BLOCK).cast("int")
    seats = met.join(crowded, "cell").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    seats = seats.select("row", "cell", "block", other.alias("other")).select(
        "row", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).checkpoint()
    # Many small cells share a group, which saves the cost of calling Python for each.
    groups = max(1, seats.count() // 20_000)
    seats = seats.withColumn("group", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["cell", "low", "high"], ignore_index=True)
        keys = frame[["cell", "low", "high"]].to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
        vectors, codes, ids = np.stack(frame.vector.to_numpy()), np.stack(frame.cells.to_numpy()), frame.row.to_numpy()
        links, roots = np.zeros(len(frame), np.int64), ids.copy()
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a > 1:
                cell, low, high = keys[a]
                links[a:b], root = _linked(vectors[a:b], codes[a:b], frame.block.to_numpy()[a:b], cell, low == high, threshold)
                roots[a:b] = ids[a:b][root]
        found = pd.DataFrame({"row": ids, "root": roots, "links": links})
        return found.groupby(["row", "root"], as_index=False).links.sum()

    found = seats.join(entries, "row").groupBy("group").applyInPandas(
        lambda frame: compare(frame), "row long, root long, links long").checkpoint()
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    edges = found.where("row <> root").select(F.col("row").alias("src"), F.col("root").alias("dst")).distinct()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    classes = connected_components(ends, edges).toDF("row", "class")
    classed = rows.select("vec_id", "row").join(classes, "row", "left").join(counts, "row", "left").withColumn(
        "class", F.coalesce("class", "row")).checkpoint()
    names = classed.groupBy("class").agg(F.min(F.struct("vec_id", "row")).alias("first"))
    return classed.join(names, "class").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("first.vec_id").alias("component_id"),
        (F.col("first.row") == F.col("row")).alias("kept"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
