"""Target-like sampling against plain Python over small invented texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeshore.llm import target_sampling


def plain_draw(docs, target, percent, least_words, longest, buckets, seed):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    raw, aim = Counter(b for _, t in docs for b in features(t)), Counter(b for t in target for b in features(t))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    fit = sorted((-row[3], -1 if row[0] is None else row[0], at) for at, row in enumerate(rows) if len(words(docs[at][1])) >= least_words)
    ranks = {at: rank + 1 for rank, (_, _, at) in enumerate(fit[:percent * len(fit) // 100])}
    return Counter((*row, ranks.get(at)) for at, row in enumerate(rows))


def test_crc_matrices_equal_zlib():
    rng = np.random.default_rng(1)
    features = [rng.bytes(n) for n in [0, 1, 2, 2, 3, 7, 7, 255, 256, 257, 258, 1000, 4099, 70_001]]
    assert target_sampling.crc32s(pa.array(features, pa.large_binary())).tolist() == [zlib.crc32(f) for f in features]
    assert len(target_sampling.crc32s(pa.array([], pa.large_binary()))) == 0


def test_draw_equals_plain_python(spark):
    rng = random.Random(8)
    words = ["Alpha", "BETA", "é", "É", "漢字", "x1", "don't", "a-b", "İ", "_", "w w", "z" * 400] + [f"w{i}" for i in range(60)]
    texts = [None, "", "  ...", "one"] + [" ".join(rng.choices(words, k=rng.choice([3, 19, 20, 21, 60]))) for _ in range(200)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (7, texts[7]), (8, texts[60])]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(9)] + [None]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' weight", "1 place")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (3, 37)):
        got = target_sampling.draw_like(rows, aims, percent, 20, longest, 500, 11)
        assert Counter(map(tuple, got.collect())) == plain_draw(docs, target, percent, 20, longest, 500, 11)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.draw_like(empty, empty).count() == 0
    few = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r["rank"] for r in target_sampling.draw_like(few, empty).collect()] == [None, None]


def test_query_has_the_plain_result_on_a_table(spark, scratch):
    texts = [(i, " ".join(f"w{(i * j) % 17}" for j in range(i % 40))) for i in range(120)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "w1 w2 w3")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = target_sampling.benchmark_like_documents(spark, scratch)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == plain_draw(texts, ["w1 w2 w3"], 10, 20, 1, 10_000, 2024)
