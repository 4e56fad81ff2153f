"""Conversations as token sequences with a loss mask, assembled from tokens.

Every turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. The two marks are reserved ids beyond the tokenizer's vocabulary, spliced
in between segments that are encoded by themselves, so no text can produce them.
Strings in a text that look like a mark are escaped besides, which keeps the
formatted text readable without ambiguity: ``<|`` becomes ``<\\|``, and a backslash is
added where one is there already.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def role_line(role: str) -> str:
    """A role as one line of the template."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # names of special tokens in a text are text
    return tokenizer


def reserved_ids(path: str) -> tuple[int, int]:
    """Ids of the start and end marks: the two after the tokenizer's own."""
    size = _tokenizer(path).get_vocab_size()
    return size, size + 1


def _assemble(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (start, end) = _tokenizer(path), reserved_ids(path)
        line = tokenizer.encode("\n", add_special_tokens=False).ids
        for batch in batches:
            found = []
            for turns in batch["turns"].to_pylist():
                parts = [part for turn in turns for part in (role_line(turn["role"]), escape(turn["text"]))]
                encoded = [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
                segments, steps, at = [], [(0, 0)], 0
                for turn, role, text in zip(turns, encoded[::2], encoded[1::2], strict=True):
                    segments += [[start], role, text, [end], line]
                    learned = int(turn["role"] == "assistant")
                    begin = at + 1 + len(role)
                    steps += [(begin, learned), (begin + len(text), -learned)]
                    at = begin + len(text) + 1 + len(line)
                # The mask is the running sum of the places where learning starts and stops.
                change = np.zeros(at + 1, np.int8)
                np.add.at(change, [place for place, _ in steps], [step for _, step in steps])
                ids = np.fromiter((i for segment in segments for i in segment), "<u4", at)
                found.append((ids.tobytes(), np.cumsum(change[:-1], dtype=np.int8).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([ids for ids, _ in found], pa.binary()), pa.array([m for _, m in found], pa.binary())],
                ["conv_id", "ids", "loss_mask"])
    return run


def format_conversations(turns: DataFrame, path: str) -> DataFrame:
    """``conv_id``, ``ids`` (little-endian unsigned 32-bit) and ``loss_mask`` (a byte
    for each id, 1 where it is learned) of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by number, then
    role and text; repeated rows are turns of their own. A null role or text counts as
    empty, null numbers come first, and a null ``conv_id`` is a conversation like any
    other. Texts of the role ``assistant`` are learned, without the marks around them. Other columns are ignored. A conversation is one
    sequence, so its turns must fit into one task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.mapInArrow(_assemble(path), "conv_id long, ids binary, loss_mask binary")


def read_conversations(formatted: DataFrame, path: str) -> DataFrame:
    """What formatted sequences hold: ``turns`` (role and text), ``loss_text``, the
    unescaped text under the mask, and ``formatted``, the text with its marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (start, end) = _tokenizer(path), reserved_ids(path)

        def decode(ids: np.ndarray) -> str:
            return tokenizer.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            turns, losses, texts = [], [], []
            for packed, mask in zip(batch["ids"].to_pylist(), batch["loss_mask"].to_pylist(), strict=True):
                ids, learned = np.frombuffer(packed, "<u4"), np.frombuffer(mask, np.int8) > 0
                turns.append([])
                text = []
                for a, b in zip(np.flatnonzero(ids == start), np.flatnonzero(ids == end), strict=True):
                    inside = decode(ids[a + 1:b])
                    role, _, said = inside.partition("\n")
                    turns[-1].append({"role": role_of(role), "text": unescape(said)})
                    text += [START, inside, END, "\n"]
                # Each run of learned ids is one text.
                edges = np.flatnonzero(np.diff(learned, prepend=False, append=False))
                losses.append("".join(unescape(decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2], strict=True)))
                texts.append("".join(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, kind), pa.array(losses, pa.string()), pa.array(texts, pa.string())],
                ["conv_id", "turns", "loss_text", "formatted"])

    return formatted.mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted string")


def formatting_digests(turns: DataFrame, path: str) -> DataFrame:
    """Sizes and digests of every formatted conversation, as read back from its tokens."""
    read = read_conversations(format_conversations(turns, path), path)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
