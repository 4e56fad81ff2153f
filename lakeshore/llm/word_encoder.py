"""Token ids of many texts at once, encoding each distinct word one time."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Texts of these characters may be lower-cased before they are split.
PLAIN_TEXT = "^[\n !-;=-~À-ÖØ-öø-ÿ‐-‧]*$"
#: A lower-case word, the punctuation after it, or both. The tokenizer takes them apart.
PLAIN_WORD = r"^[a-zß-öø-ÿ]*[!-&(-/:-@\[-`{-~]*$"
WORD_THEN_MARKS = r"^([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)$"


class WordEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` for a
    tokenizer that lower-cases and never joins text across white space.

    White space ends every token, so a text's ids are its words' ids in a row.
    Words met before come from a table of words and their ids, which is emptied when it
    takes more than ``max_bytes``. Words beyond plain Latin letters and punctuation go
    to the tokenizer as they are.
    """

    def __init__(self, path: str, max_bytes: int = 32 << 20):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        definition["truncation"] = definition["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(definition))
        self.merger = Tokenizer.from_str(json.dumps(definition))
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends_word[number] = token.endswith("</w>")
        self.max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words in a row, and how many each has."""
        parts = pc.replace_substring_regex(words, WORD_THEN_MARKS, r"\1 \2")
        ids = [np.zeros(0, np.uint32)]
        for at in range(0, len(parts), 5000):
            text = pc.binary_join(pa.array([parts[at:at + 5000].to_pylist()]), " ")[0].as_py()
            ids.append(np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(ids)
        last = np.cumsum(1 + pc.count_substring(parts, " ").to_numpy()) - 1
        return ids, np.diff((np.flatnonzero(self.ends_word[ids]) + 1)[last], prepend=0)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add words that the table lacks; returns their places in it. The empty word has no ids."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN_WORD), pc.not_equal(words, ""))
        known, other = words.filter(plain), words.filter(pc.invert(plain))
        is_plain = plain.to_numpy(zero_copy_only=False)
        places = np.empty(len(words), np.int64)
        places[np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)])] = len(self.words) + np.arange(len(words))
        ids, sizes = self._plain_ids(known)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(other.to_pylist(), add_special_tokens=False)]
        self.words = pa.concat_arrays([self.words, known, other])
        self.ids = np.concatenate([self.ids, ids, *(np.array(e, np.uint32) for e in encoded)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*sizes, *map(len, encoded)], dtype=np.int64)])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the position at which each text's ids
        start, with the total at the end. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        plain = pc.match_substring_regex(texts, PLAIN_TEXT)
        texts = pc.replace_substring(pc.if_else(plain, pc.utf8_lower(texts), texts), "\n", " ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > self.max_bytes:
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        places, is_new = pc.fill_null(known, 0).to_numpy().astype(np.int64), pc.is_null(known)
        places[is_new.to_numpy(zero_copy_only=False)] = self._learn(words.filter(is_new))
        entries = places[coded.indices.to_numpy()]
        starts = self.ends[entries]
        counts = self.ends[entries + 1] - starts
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(total)]
        offsets = split.offsets.to_numpy()
        return ids, np.concatenate([[0], ends])[offsets - offsets[0]]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    return WordEncoder(path)
