"""Byte-pair encoding of whole texts, long ones in parallel parts that are joined
exactly, and decoding.

A text longer than ``PART`` code points is cut into parts wherever the count
falls, in the middle of a word too. The parts are encoded as rows of their own, on
any executor. As white space ends every token, all that lies between the first and
the last white space of a part stands as it is. The stretches across the cuts, which
are as long as the text is unsplit there, are joined in a tree: a window around each
join is encoded afresh, and grows until it repeats tokens of the left part and of the
right part at the places where they have them. From there on both sides stand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType
from tokenizers import Tokenizer

from lakeshore.llm.batches import text_slices
from lakeshore.llm.word_encoder import word_encoder

#: Code points of text that are encoded as one part.
PART = 32_768
#: Code points at a cut that may read differently once the other side is there: a
#: special token's name, a composed letter or a contraction can lie across it.
MARGIN = 32
#: Code points of a stretch across cuts that is encoded at once instead of joined.
SHORT = 1024

Tokens = np.ndarray
"""Rows of id, start and end; positions are code points of the whole text."""


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokens_of(tokenizer: Tokenizer, text: str, start: int = 0) -> Tokens:
    encoded = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(encoded.offsets, np.int64).reshape(-1, 2) + start
    return np.column_stack([np.array(encoded.ids, np.int64), spans]).astype(np.int64)


def _shared(a: Tokens, b: Tokens, low: int, high: int) -> list[tuple[int, int]]:
    """Indices of tokens that both hold with equal ids and places within [low, high]."""
    places = {tuple(row): i for i, row in enumerate(a.tolist()) if low <= row[1] and row[2] <= high}
    return [(places[row], j) for j, row in enumerate(map(tuple, b.tolist())) if row in places]


def join_tokens(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, cut: int, start: int, end: int) -> Tokens:
    """Tokens of ``text[start:end]`` from those of its two sides of ``cut``."""
    width = 4 * MARGIN
    while cut - width > start or cut + width < end:
        low, high = max(start, cut - width), min(end, cut + width)
        first = int(np.searchsorted(left[:, 1], low))
        last = int(np.searchsorted(right[:, 2], high, side="right"))
        if first < len(left):
            low = int(left[first, 1])
        window = tokens_of(tokenizer, text[low:high], low)
        # At an end of the whole stretch that side has nothing left to agree on.
        before = [(0, 0)] if low == start else _shared(left[first:], window, low, cut - MARGIN)
        after = [(last, len(window))] if high == end else _shared(right[:last], window, cut + MARGIN, high - MARGIN)
        if low == start:
            first = 0
        if before and after:
            (i, a), (j, b) = before[-1], after[0]
            return np.concatenate([left[:first + i], window[a:b], right[j:] if high < end else right[:0]])
        width *= 2
    return tokens_of(tokenizer, text[start:end], start)


def join_parts(tokenizer: Tokenizer, text: str, parts: list[Tokens], cuts: list[int]) -> Tokens:
    """Tokens of a text from those of its parts; ``cuts`` holds the parts' starts
    and the text's length."""
    bounds = list(zip(cuts, cuts[1:], strict=False))
    while len(parts) > 1:
        joined, spans = [], []
        for i in range(0, len(parts) - 1, 2):
            (start, cut), (_, end) = bounds[i:i + 2]
            joined.append(join_tokens(tokenizer, text, parts[i], parts[i + 1], cut, start, end))
            spans.append((start, end))
        if len(parts) % 2:
            joined.append(parts[-1])
            spans.append(bounds[-1])
        parts, bounds = joined, spans
    return parts[0]


def _packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value of little-endian unsigned 32-bit ids for each text."""
    offsets = pa.py_buffer((bounds * 4).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids.astype("<u4").tobytes())])


def _encode_batches(path: str, text: str, output: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in text_slices(batches, text):
            ids = _packed(*encoder.encode(batch[text]))
            kept = [name for name in batch.schema.names if name != text]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), ids], [*kept, output])
    return run


def _edges(text: str) -> tuple[int, int]:
    """The places of the first and the last white space, or twice the text's length."""
    found = [at for at in (text.find(" "), text.find("\n"), text.rfind(" "), text.rfind("\n")) if at >= 0]
    return min(found, default=len(text)), max(found, default=len(text))


PART_SCHEMA = "_text_key string, part int, ids binary, head string, head_tokens binary, tail string, tail_tokens binary"


def _encode_parts(path: str):
    """Ids between the outer white spaces of each part, and the text beyond them, with
    its tokens where it is long. A part without white space is all ``head``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in text_slices(batches, size=1 << 20):
            texts = batch["text"].to_pylist()
            edges = [_edges(text) for text in texts]
            inner = _packed(*encoder.encode(pa.array([text[a:b] for text, (a, b) in zip(texts, edges, strict=True)], pa.string())))
            columns = [batch["_text_key"], batch["part"], inner]
            for ends in ([text[:a] for text, (a, _) in zip(texts, edges, strict=True)], [text[b:] for text, (_, b) in zip(texts, edges, strict=True)]):
                tokens = [tokens_of(encoder.tokenizer, end).astype("<i4").tobytes() if len(end) > SHORT else None for end in ends]
                columns += [pa.array(ends, pa.string()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_text_key", "part", "ids", "head", "head_tokens", "tail", "tail_tokens"])
    return run


def stretch_ids(tokenizer: Tokenizer, pieces: list[tuple[str, bytes | None]]) -> bytes:
    """Ids of the text that the pieces make together, from their tokens."""
    text = "".join(piece for piece, _ in pieces)
    if len(text) <= SHORT:
        tokens = tokens_of(tokenizer, text)
    else:
        cuts = np.cumsum([0, *(len(piece) for piece, _ in pieces)]).tolist()
        parts = [np.frombuffer(known, "<i4").reshape(-1, 3).astype(np.int64) + [0, at, at] if known else tokens_of(tokenizer, piece, at)
                 for (piece, known), at in zip(pieces, cuts, strict=False)]
        tokens = join_parts(tokenizer, text, parts, cuts)
    return tokens[:, 0].astype("<u4").tobytes()


def _join_rows(path: str, output: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_encoder(path).tokenizer
        for batch in batches:
            for at in range(batch.num_rows):
                row, done, across = batch.slice(at, 1).to_pylist()[0], [], []
                for part in row["parts"]:
                    across.append((part["head"], part["head_tokens"]))
                    if part["tail"]:
                        done += [stretch_ids(tokenizer, across), part["ids"]]
                        across = [(part["tail"], part["tail_tokens"])]
                done.append(stretch_ids(tokenizer, across))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["_text_key"]]), pa.array([b"".join(done)], pa.binary())], ["_text_key", output])
    return run


def encode(docs: DataFrame, path: str, text: str = "text", output: str = "ids", part: int = PART) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``output`` in place of the text.

    Ids are those of ``Tokenizer.encode(text, add_special_tokens=False)`` without
    truncation or padding, packed as little-endian unsigned 32-bit integers. A
    null or empty text has none. Equal long texts are encoded once. The tokenizer
    file at ``path`` must exist on every executor, must lower-case, and must not
    join text across white space. A column named ``output`` is replaced.
    """
    rows = docs.drop(output).withColumn(text, F.coalesce(F.col(text), F.lit("")))
    kept = StructType([field for field in rows.schema.fields if field.name != text])
    schema = StructType([*kept.fields]).add(output, BinaryType())
    is_long = F.length(text) > part
    short = rows.where(~is_long).mapInArrow(_encode_batches(path, text, output), schema)

    keyed = rows.where(is_long).withColumn("_text_key", F.sha2(text, 256))
    pieces = F.posexplode(F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{part}}}"), F.lit(0))).alias("part", "text")
    parts = keyed.dropDuplicates(["_text_key"]).select("_text_key", pieces).repartition(F.col("_text_key"), F.col("part"))
    parts = parts.mapInArrow(_encode_parts(path), PART_SCHEMA)
    joined = (parts.groupBy("_text_key").agg(F.sort_array(F.collect_list(F.struct(*parts.columns[1:]))).alias("parts"))
              .mapInArrow(_join_rows(path, output), StructType().add("_text_key", StringType()).add(output, BinaryType())))
    long = keyed.drop(text).join(joined, "_text_key").drop("_text_key")
    return short.unionByName(long)


def decode(rows: DataFrame, path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``rows`` with the text of packed token ids, as
    ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives it, in place of the ids."""
    rows = rows.drop(output)
    schema = StructType([field for field in rows.schema.fields if field.name != ids]).add(output, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_encoder(path).tokenizer
        for batch in text_slices(batches, ids, 1 << 20):
            packed = [np.frombuffer(value or b"", "<u4").tolist() for value in batch[ids].to_pylist()]
            kept = [name for name in batch.schema.names if name != ids]
            texts = pa.array(tokenizer.decode_batch(packed, skip_special_tokens=False), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), texts], [*kept, output])

    return rows.mapInArrow(run, schema)


def round_trip_digests(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoded text."""
    path = tokenizer or tokenizer_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = encode(docs, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(ids, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
