"""Bounded consistent hashing against inserting keys one by one."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import hash_ring


def shard_rows(placed):
    return placed.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"),
                                       F.countDistinct("slot").alias("slots")).collect()


def test_stretches_equal_single_insertions():
    rng = np.random.default_rng(3)
    for _ in range(300):
        shards, nodes = rng.integers(1, 6), rng.integers(1, 20)
        owners = [*range(shards), *rng.integers(0, shards, nodes).tolist()]
        counts = rng.integers(0, 9, len(owners)).tolist()
        room = hash_ring.bounds(sum(counts), int(shards), float(rng.choice([0, 0.1, 0.5])))
        stretches = hash_ring.spread(counts, owners, room)
        # Every node fills up with its own keys, then the others walk on one by one.
        left, waiting, wanted, number = list(room), [], {}, 0
        for node, count in enumerate(counts):
            for _ in range(count):
                if left[owners[node]]:
                    left[owners[node]] -= 1
                    wanted[number] = owners[node]
                else:
                    waiting.append((number, node))
                number += 1
        got = {s.start + i: (s.shard, s.slot + i) for s in stretches for i in range(s.length)}
        assert sorted(got) == list(range(number)) and len(set(got.values())) == number
        assert all(got[k][0] == shard for k, shard in wanted.items())
        totals = np.bincount([shard for shard, _ in got.values()], minlength=shards)
        assert (totals <= room).all()
        for key, node in waiting:  # passed only nodes whose shards ended up full
            walked = [owners[(node + step) % len(owners)] for step in range(len(owners))]
            assert all(totals[shard] == room[shard] for shard in walked[:walked.index(got[key][0])])


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.lit("clash").alias("shard"))
    eight, nine = (hash_ring.place_on_ring(rows, "key", n) for n in (8, 9))
    assert all(r.n == 2500 and r.low == 0 and r.high == 2499 and r.slots == 2500 for r in shard_rows(eight))
    moved = eight.join(nine.withColumnRenamed("shard", "new"), "key").where("shard <> new").count()
    assert moved < 0.15 * 20_000
    loose = [r.n for r in shard_rows(hash_ring.place_on_ring(rows, "key", 8, slack=0.02))]
    assert sum(loose) == 20_000 and max(loose) <= 2550


def test_repeated_and_null_keys_keep_every_row(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 400, F.lit(7)).when(F.col("id") > 300, F.col("id")).alias("key"), "id")
    placed = hash_ring.place_on_ring(rows, "key", 4).collect()
    assert sorted(r.id for r in placed) == list(range(1003))
    assert sorted(np.bincount([r.shard for r in placed])) == [250, 251, 251, 251]
    assert hash_ring.place_on_ring(rows.where("false"), "key", 4).count() == 0


def test_documents_keep_size_and_checksum(spark, scratch):
    texts = [None, "", "é漢", "a" * 9000, "same", "same"] + [f"text {i}" for i in range(30)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    placed = hash_ring.even_shards(spark, scratch)
    assert placed.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    for row in placed.collect():
        raw = (texts[row.doc_id] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
    assert {(r.n, r.low, r.high) for r in shard_rows(placed)} == {(5, 0, 4), (4, 0, 3)}
    hash_ring.write_shards(placed, f"{scratch}/shards")
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.select(placed.columns).exceptAll(placed).isEmpty() and stored.count() == 36
