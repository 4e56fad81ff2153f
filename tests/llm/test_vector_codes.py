"""Vector codes against plain Python over all entries and rows."""

import hashlib
import math

import numpy as np
import pytest

from lakeshore.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors of (id, vector, label) rows with finite vectors of one length."""
    width = len(rows[0][1]) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for i, v, _ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(value, book):
        squares = [sum((a - b) ** 2 for a, b in zip(value, entry, strict=True)) for entry in book]
        return squares.index(min(squares)), min(squares)

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for value in cut.values():
                groups[nearest(value[p], book)[0]].append(value[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g, strict=True)] if g else e for g, e in zip(groups, book, strict=True)]
    found = {i: [nearest(value[p], books[p]) for p in range(parts)] for i, value in cut.items()}
    return {i: ("".join(f"{n:02x}" for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width, bits", [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_neighbours_touch(width, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), -1).reshape(-1, width)
    keys = vector_codes.hilbert_keys(points, bits)
    assert sorted(keys.tolist()) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_codes_equal_plain_python(spark, scratch):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((9, 24))
    vectors = centres[rng.integers(0, 9, 700)] + 0.05 * rng.standard_normal((700, 24))
    vectors[300:420] = vectors[3]  # many equal vectors
    vectors[5] = vectors[4]  # equal entries: the second is never used
    rows = [(int(i), v.tolist(), None if k % 9 == 0 else int(k % 4)) for k, (i, v) in enumerate(zip(rng.permutation(700) - 50, vectors, strict=True))]
    odd = [(-90, None, 1), (-91, [float("nan")] + [0.0] * 23, 1), (-92, [float("inf")] * 24, None), (-93, [None] + [0.0] * 23, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "'clash' code")
    table.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    codes, books = plain_codes(rows, 8, 16, 6)
    errors = {label: sum(codes[i][1] for i, _, other in rows if other == label) for _, _, label in rows}
    digest = hashlib.sha256(",".join(str(n) for book in books for entry in book for n in entry).encode()).hexdigest()
    got = {tuple(row) for row in vector_codes.embedding_codes(spark, scratch).collect()}
    assert got == {(i, *codes[i], errors[label], digest) for i, _, label in rows}


def test_few_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    assert vector_codes.compress(spark.createDataFrame([], schema))[0].count() == 0
    one = spark.createDataFrame([(1, [0.5] * 3, "a"), (None, [1e300, -1e300, 0.0], None), (0, [], "a"), (2, [1.0], "a")], schema)
    coded, books = vector_codes.compress(one, parts=2)
    assert books.shape == (2, 2, 2)
    assert sorted((str(r.vec_id), r.code, r.error) for r in coded.collect()) == [("1", "0000", 0), ("None", "0101", 0)]


def test_single_choice_blocks_give_the_same_sums(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(16) * 5, 400, axis=0) + 0.01 * rng.standard_normal((6400, 16))
    rows = spark.createDataFrame([(i * 401 % 6400, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, vector array<double>, label int")
    blocks = vector_codes.block_table(rows, 2, 4096)
    whole = vector_codes.whole_parts(vectors, 2, 4096)
    books = whole[::400].transpose(1, 0, 2).copy()
    lengths = [len(listed[0]) for batch in blocks.toArrow().to_batches() for _, listed in vector_codes._Blocks(batch, 8).shortlists(books)]
    assert 1 in lengths
    wanted = books.copy()
    for part in range(2):
        nearest = ((whole[:, part, None] - books[part]) ** 2).sum(-1).argmin(1)
        for entry in np.unique(nearest):
            wanted[part, entry] = whole[nearest == entry, part].sum(0) // (nearest == entry).sum()
    assert (vector_codes.refine(blocks, books) == wanted).all()
