"""Byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from lakeshore.llm import bpe_tree


def test_round_trip_digests_of_short_long_and_unsplit_texts(spark, scratch):
    rng, tokenizer = random.Random(1), bpe_tree.word_encoder(bpe_tree.tokenizer_file()).tokenizer
    words = ["The", "quick", "don't", "naïve", "漢字", "x1y2", "<|endoftext|>", "...", "\n", "  ", "É"]
    texts = [None, "", "one word"] + [" ".join(rng.choices(words, k=20)) for _ in range(300)]
    texts += [" ".join(rng.choices(words, k=400_000)), "".join(rng.choices("abcdé'1.", k=150_000)), "ab " * 20_000 + "z" * 90_000 + " end"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in bpe_tree.round_trip_digests(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(rows[number]) == (number, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                       hashlib.sha256(decoded.encode()).hexdigest())


def test_word_table_is_emptied_when_full():
    encoder = bpe_tree.word_encoder.__wrapped__(bpe_tree.tokenizer_file())
    encoder.max_bytes = 20_000
    for start in range(0, 4000, 100):
        text = " ".join(f"w{chr(97 + i % 26)}{i}, é{chr(97 + i % 25)}b{chr(97 + i // 26 % 26)}!?" for i in range(start, start + 100))
        assert encoder.encode(pa.array([text, None, ""]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) < 1000
