"""Even shards from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hashes, and a key belongs to the next
node clockwise. No shard takes more than its bound: keys that find theirs full go on
clockwise to the next node with room. Shards are thus even, and a new shard moves few
rows besides those that it takes.

All keys are numbered around the ring, so a node's keys are one stretch of numbers.
What overflows is decided for stretches, of which there are as many as nodes, and a
row only looks up the stretch that holds its number.
"""

from __future__ import annotations

import hashlib
from collections import deque
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.numbering import numbered

#: Virtual nodes of each shard.
NODES = 512


class Stretch(NamedTuple):
    """Rows ``start`` to ``start + length`` around the ring, and their place in a shard."""
    start: int
    length: int
    shard: int
    slot: int


def ring(shards: int, nodes: int = NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in clockwise order, and the shard of each. The
    nodes of a shard depend on its number alone."""
    names = [(shard, node) for shard in range(shards) for node in range(nodes)]
    places = np.array([int.from_bytes(hashlib.sha256(f"{s}/{n}".encode()).digest()[:8], "little", signed=True) for s, n in names])
    order = np.argsort(places, kind="stable")
    return places[order], np.array([shard for shard, _ in names])[order]


def bounds(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows that each shard takes: an even share, or ``slack`` more than that.
    Without slack the first shards take one more where the rows do not divide evenly."""
    if slack:
        return [int(np.ceil(rows * (1 + slack) / shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def spread(counts: list[int], owners: list[int], room: list[int]) -> list[Stretch]:
    """Stretches of all rows, given how many belong to each node in clockwise order.

    A node first takes its own rows; what it has no room for goes on clockwise, and
    those that have gone furthest are taken first.
    """
    room, used, found, beyond, start = list(room), [0] * len(room), [], [], 0

    def take(first: int, length: int, shard: int) -> int:
        length = min(length, room[shard])
        if length:
            found.append(Stretch(first, length, shard, used[shard]))
            used[shard] += length
            room[shard] -= length
        return length

    for count, shard in zip(counts, owners, strict=True):
        taken = take(start, count, shard)
        beyond.append((start + taken, count - taken))
        start += count
    moving: deque[tuple[int, int]] = deque()
    for at in range(2 * len(owners)):  # the second turn takes what passed the end of the ring
        while moving and room[owners[at % len(owners)]]:
            first, length = moving.popleft()
            taken = take(first, length, owners[at % len(owners)])
            if taken < length:
                moving.appendleft((first + taken, length - taken))
        if at < len(owners) and beyond[at][1]:
            moving.append(beyond[at])
    return sorted(found)


def place_on_ring(rows: DataFrame, key: str, shards: int, slack: float = 0.0, nodes: int = NODES) -> DataFrame:
    """``rows`` with their ``shard``, from 0, and ``slot``, their place in it, from 0
    without gaps. Columns of these names are replaced.

    Without ``slack`` the shards' row counts differ by at most one; with it, no shard
    holds more than that share above the mean, and fewer rows move when shards are
    added. Rows with equal or null keys follow each other on the ring, so they share a
    shard unless its bound falls among them.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    places, owners = ring(shards, nodes)
    placed = numbered(rows.select(*kept, F.xxhash64(key).alias("_hash")), "_hash", key, name="_number")

    @F.pandas_udf("int")
    def next_node(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, hashes.to_numpy()).astype(np.int32))

    # Keys after the last node belong to the first one, but come last in the numbering.
    found = placed.select(next_node("_hash").alias("node")).groupBy("node").count().toPandas()
    counts = np.zeros(len(places) + 1, np.int64)
    counts[found.node] = found["count"]
    stretches = spread(counts.tolist(), [*owners.tolist(), int(owners[0])], bounds(int(counts.sum()), shards, slack))
    starts, _, owner, slots = np.array(stretches, np.int64).reshape(-1, 4).T

    @F.pandas_udf("shard int, slot long")
    def look_up(numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, numbers.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": owner[at].astype(np.int32), "slot": slots[at] + numbers.to_numpy() - starts[at]})

    return placed.withColumn("_at", look_up("_number")).select(*kept, "_at.shard", "_at.slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write placed rows as Parquet, one folder for each shard, rows in the order of
    their slots. Large shards become several files, whose names follow that order."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def even_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text.

    ``size`` is the UTF-8 length plus one; a null text counts as empty. ``law`` names
    what holds for the shards: their numbers of rows differ by at most one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return place_on_ring(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
