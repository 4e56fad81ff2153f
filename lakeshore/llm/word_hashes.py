"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and where each text's words start, with
    the total at the end. Words end at a space or one of the characters 9 to 13;
    null counts as empty. Each distinct word is hashed once."""
    texts = pc.fill_null(texts, "")
    for space in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, space, " ")
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    offsets = split.offsets.to_numpy()
    if not len(vocabulary):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = coded.indices.to_numpy()
    is_word = (vocabulary != "")[codes]
    hashes = pd.util.hash_array(vocabulary, categorize=False)[codes[is_word]]
    return hashes, np.concatenate([[0], np.cumsum(is_word)])[offsets - offsets[0]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
