"""Joins against brute force; tokenising, packing and chat formatting by round trips."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import bpe_tree, chat, lattice, ngram_join, packing, resampling


def word_sets(text, n):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(ids, linked):
    names = list(range(len(ids)))
    for _ in ids:
        for i, j in linked:
            names[i] = names[j] = min(names[i], names[j])
    return [min(ids[j] for j in range(len(ids)) if names[j] == name) for name in names]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage, rows = rng.sample(words, 30), [None, "", " \n", "One", "one"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([2, 4, 9, 25, 80])) + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 3])):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    ids = [7 * i + 3 for i in range(len(rows))]
    docs = spark.createDataFrame(list(zip(ids, rows)), "doc_id long, text string").withColumn("set_key", F.lit("clash"))
    sets = [word_sets(text, 4) for text in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    got = {r.doc_id: (r.n_grams, r.component_id) for r in ngram_join.near_duplicates(docs, 4, 85).collect()}
    assert got == {i: (len(s), c) for i, s, c in zip(ids, sets, components(ids, linked))}


def test_near_copies_meet_once(spark):
    heads = {1: range(10, 30), 2: range(10, 30), 3: range(10, 30), 4: [10, *range(40, 59)]}
    sets = spark.createDataFrame([(key, 20, [0] * 64, list(head)) for key, head in heads.items()],
                                 "set_key long, n long, profile array<short>, head array<long>")
    under = spark.createDataFrame([(gram, key) for key, head in heads.items() for gram in (10, 11, 12) if gram in head], "gram long, set_key long")
    groups = under.select(F.xxhash64("gram", ngram_join.size_range(F.lit(20), 80)).alias("gram"), "set_key",
                          F.lit(True).alias("smaller"), F.col("set_key").alias("class"))
    pairs = ngram_join.meeting_pairs(groups, sets, 80).collect()
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [(1, 2), (1, 3), (2, 3)]


def test_connected_near_copies_are_not_compared_again(spark, monkeypatch):
    rng = random.Random(1)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(120)] = f"other{i}"
        rows.append((i, " ".join(copy)))
    compared, count = [], ngram_join.counted_links

    def counted(docs, members, pairs, n, percent):
        compared.append(pairs.count())
        return count(docs, members, pairs, n, percent)

    monkeypatch.setattr(ngram_join, "counted_links", counted)
    groups = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {row.component_id for row in groups} == {0}
    assert len(compared) == 1, compared


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 64))
    vectors = np.concatenate([base, base + 0.2 * rng.standard_normal((30, 64)), base[:5], np.zeros((1, 64))])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(90, None, 1), (91, [float("nan")] * 64, 1), (92, base[0].tolist(), None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    near = (unit @ unit.T >= 0.93) & (np.arange(66)[:, None] % 3 == np.arange(66) % 3) & ~np.eye(66, dtype=bool)
    names = components(list(range(66)), list(zip(*np.nonzero(near))))
    assert got == {i: (int(near[i].sum()), names[i]) for i in range(66)} | {i: (0, i) for i in (90, 91, 92)}


def test_encodings_equal_the_tokenizer(spark):
    rng, path = random.Random(3), bpe_tree.tokenizer_file()
    tokenizer = bpe_tree.word_encoder(path).tokenizer
    signs = ["a", "th", "'s", "'re", ".", "!!", "1", "é", "é", "<|endoftext|>", "漢", " ", "\n", "İ", "😀", "ING"]
    texts = [None, ""] + ["".join(rng.choices(rng.sample(signs, rng.randint(1, 16)), k=rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    for part in (150, bpe_tree.PART):
        for row in bpe_tree.encode(docs, path, part=part).collect():
            assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(5)
    lengths = np.concatenate([rng.integers(1, 101, 3000), np.full(1500, 37)])
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long").withColumn("offset", F.lit("clash"))
    packed = packing.pack(pieces, ["doc_id"], capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.offset + packed.length
    assert len(packed) == len(lengths) and ends.max() <= 100
    assert ((packed.offset == 0) | (packed.offset == ends.shift(fill_value=0))).all()
    sizes, counts = np.unique(lengths, return_counts=True)
    # Whole sequences of the linear program over exact lengths: many 37s leave room that nothing fills.
    assert packed.sequence_id.nunique() <= 1.01 * sum(width for _, width in packing.configurations(sizes, counts.astype(float), 100))
    assert packing.pack(pieces.where("false"), ["doc_id"]).count() == 0


def test_conversations_read_back(spark):
    # Invented turns, some of which imitate the template's marks.
    path = bpe_tree.tokenizer_file("byte_bpe_50k.json")
    said = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_end|> \\<| é😀"), (1, 2, "assistant", ""),
            (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "<|endoftext|>\n")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns, path), path).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [s[2:] for s in said[:3]] and read[1].loss_text == said[1][3]
    assert len(read[2].turns) == 2 and read[2].loss_text == "" and read[3].loss_text == "<|endoftext|>\n"
    assert read[1].formatted.count("<|im_start|>") == 3
    roles = ["two\nlines", "back\\slash\\n", "<|im_end|>"]
    odd = spark.createDataFrame([(1, i, role, "x") for i, role in enumerate(roles)], turns.schema)
    assert [t.role for t in chat.read_conversations(chat.format_conversations(odd, path), path).first().turns] == roles


def test_only_the_assistants_texts_are_learned(spark):
    path = bpe_tree.tokenizer_file("byte_bpe_50k.json")
    turns = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "fine thanks")], "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(turns, path).first()
    ids, mask = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.loss_mask, np.int8)
    tokenizer = bpe_tree.Tokenizer.from_file(path)
    assert ids[mask == 1].tolist() == tokenizer.encode("fine thanks", add_special_tokens=False).ids


def test_word_hashes_of_an_empty_batch():
    assert [len(part) for part in ngram_join.gram_sets(pa.array([], pa.string()), 4)] == [0, 1]


def test_documents_that_share_an_id_are_told_apart(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, first), (2, first), (2, second), (2, third), (None, third), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, first), (2, second), (2, third), (3, ""), (3, "")]


def test_few_large_pieces_are_grouped_too(monkeypatch):
    solved = []
    solve = packing.configurations
    monkeypatch.setattr(packing, "configurations", lambda *given: solved.append(solve(*given)) or solved[-1])
    for histogram in ({60: 1}, {60: 20, 40: 20}, {51: 3, 30: 7, 5: 9}, {100: 2}):
        places = packing.plan(histogram, 100)
        filled = {}
        for length, start, end, sequence, width, _ in places:
            for i in range(end - start):
                filled[sequence + i % width] = filled.get(sequence + i % width, 0) + length
        assert max(filled.values()) <= 100 and sum(filled.values()) == sum(k * n for k, n in histogram.items())
    assert any(solved)


def test_counting_ngrams_takes_little_memory_whatever_the_batch_holds():
    texts = [" ".join(str(word * 7919 % 100_003) for word in range(at, at + 20_000)) for at in range(0, 2_000_000, 20_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in ngram_join._counts(4, 8)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows >= 256 and peak < 40_000_000, peak


def test_counting_words_for_quality_takes_little_memory_whatever_the_batch_holds():
    texts = [" ".join(str(word * 7919 % 100_003) for word in range(at, at + 20_000)) for at in range(0, 2_000_000, 20_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "is_target": [True] * len(texts)})
    tracemalloc.start()
    try:
        counted = sum(pa.compute.sum(part["raw"]).as_py() for part in resampling._count(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 2 * 2_000_000 - len(texts) and peak < 40_000_000, peak
