"""Best-fit packing of documents into token sequences of one fixed length, by
linear grouping.

The number of pieces of each length is all that a packing depends on, and there
are at most as many lengths as a sequence has tokens. So the packing is worked
out on that histogram, whatever the number of documents, and Spark then deals the
pieces out to their places:

1. Large pieces are put in order and cut into groups of equal size; lengths are
   rounded up to the largest of their group, which leaves few sizes.
2. A linear program over those sizes finds which configurations of pieces fill
   sequences best, and how often each is used.
3. Actual lengths take the places of the rounded ones, which frees some room.
4. What is left over, the small pieces above all, goes best-fit into the free room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.bpe_tree import encode, tokenizer_file
from lakeshore.session import checkpoint_root

CAPACITY = 4096
#: Closes every document.
END_ID = 1
#: Most groups of large pieces; few pieces make fewer groups, of four or more where there are as many.
GROUPS = 48
#: Share of a sequence above which a piece counts as large. At most two such pieces go
#: into a sequence, which leaves the small ones enough room to fill.
LARGE = 0.4

Placement = tuple[int, int, int, int, int, int]
"""Length, first number and end number of its pieces placed here, first sequence,
number of sequences side by side, and offset. Piece ``first + i`` goes to sequence
``sequence + i % width`` at ``offset + i // width * length``."""


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size make the most worth that fits into ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        best[room] = best[room - 1]
        if len(fits):
            gains = best[room - sizes[fits]] + worth[fits]
            if gains.max() > best[room] + 1e-12:
                best[room], choice[room] = gains.max(), fits[gains.argmax()]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many whole sequences to fill with each: the linear
    program's answer, rounded down. Each step swaps in the configuration that
    saves the most at the current prices, until none saves anything."""
    basis = np.diag((capacity // sizes).astype(float))
    # Groups are equally large, so steps would often save nothing and could go in circles.
    apart = demand * (1 + np.linspace(1e-6, 1e-4, len(sizes)) ** 1.1)
    while True:
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = best_configuration(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        amounts, change = np.linalg.solve(basis, apart), np.linalg.solve(basis, entering)
        ratios = np.full(len(sizes), np.inf)
        np.divide(amounts, change, out=ratios, where=change > 1e-9)
        basis[:, int(ratios.argmin())] = entering
    left, chosen = demand.copy(), []
    for i, amount in enumerate(np.linalg.solve(basis, demand)):
        pieces = basis[:, i].round().astype(int)
        width = int(min(amount + 1e-6, *(left[pieces > 0] / pieces[pieces > 0])))
        if width > 0:
            left -= width * pieces
            chosen.append((pieces, width))
    return chosen


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Places for ``histogram[length]`` pieces of each length, numbered from 0."""
    small = int(LARGE * capacity)
    used: dict[int, int] = defaultdict(int)
    placements: list[Placement] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, number of sequences)
    rooms: list[int] = []  # keys of free, ascending
    sequences = 0

    def release(sequence: int, width: int, room: int) -> None:
        if width and room:
            if not free[room]:
                insort(rooms, room)
            free[room].append((sequence, width))

    def place(length: int, each: int, sequence: int, width: int, room: int) -> None:
        """``each`` pieces of one length into every one of ``width`` sequences."""
        placements.append((length, used[length], used[length] + each * width, sequence, width, capacity - room))
        used[length] += each * width

    def best_fit(length: int, number: int) -> None:
        nonlocal sequences
        while number:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                sequence, width = free[room].pop()
                if not free[room]:
                    rooms.pop(at)
            else:
                sequence, width = sequences, -(-number // (capacity // length))
                sequences += width
            each = room // length
            full = min(width, number // each)
            rest = min(number - full * each, each) if full < width else 0
            if full:
                place(length, each, sequence, full, room)
                release(sequence, full, room - each * length)
            if rest:
                place(length, rest, sequence + full, 1, room)
                release(sequence + full, 1, room - rest * length)
            release(sequence + full + bool(rest), width - full - bool(rest), room)
            number -= full * each + rest

    large = [(length, histogram[length]) for length in sorted(histogram) if small < length <= capacity]
    total = sum(number for _, number in large)
    if total:
        number_of_groups = min(GROUPS, max(1, total // 4))
        lengths = np.array([length for length, _ in large])
        ends = np.cumsum([number for _, number in large])
        cuts = [round(total * (i + 1) / number_of_groups) for i in range(number_of_groups)]
        grid = max(1, capacity // 512)
        tops = lengths[np.searchsorted(ends, cuts)]
        sizes, members = np.unique(-(-tops // grid), return_inverse=True)
        demand = np.bincount(members, weights=np.diff([0, *cuts]))
        # Pieces of each group from the shortest up, as runs of one length.
        runs: list[list[list[int]]] = [[] for _ in sizes]
        start = 0
        for group, cut in zip(members, cuts, strict=True):
            for length, end in zip(lengths, ends, strict=True):
                number = min(end, cut) - max(start, end - histogram[int(length)])
                if number > 0:
                    runs[group].append([int(length), int(number)])
            start = cut
        for pieces, width in configurations(sizes, demand, capacity // grid):
            stretches = [(sequences, width, capacity)]
            sequences += width
            for group in np.repeat(np.arange(len(sizes)), pieces):
                after = []
                for sequence, breadth, room in stretches:
                    while breadth:
                        run = runs[group][-1]
                        part = min(run[1], breadth)
                        place(run[0], 1, sequence, part, room)
                        after.append((sequence, part, room - run[0]))
                        sequence, breadth, run[1] = sequence + part, breadth - part, run[1] - part
                        if not run[1]:
                            runs[group].pop()
                stretches = after
            for stretch in stretches:
                release(*stretch)
    for length in sorted(histogram, reverse=True):
        best_fit(length, histogram[length] - used[length])
    return placements


def cut_pieces(docs: DataFrame, ids: str = "ids", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most
    ``capacity``: ``piece`` from 0, ``start``, ``length`` and the piece's ``ids``."""
    end = F.unhex(F.lit(end_id.to_bytes(4, "little").hex()))
    closed = docs.withColumn(ids, F.concat(F.coalesce(F.col(ids), F.unhex(F.lit(""))), end))
    starts = F.sequence(F.lit(0), F.length(ids) - 1, F.lit(4 * capacity))
    pieces = closed.select(*closed.columns, F.posexplode(starts).alias("piece", "_at"))
    return (pieces.withColumn(ids, F.substring(F.col(ids), F.col("_at") + 1, F.lit(4 * capacity)))
            .withColumn("start", (F.col("_at") / 4).cast("long"))
            .withColumn("length", (F.length(ids) / 4).cast("long")).drop("_at"))


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY, salts: int = 32) -> DataFrame:
    """``pieces`` with the sequence and offset of each: ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``. Offsets start at 0 and leave no
    gaps; a sequence's free room is at its end. ``key`` names columns that tell
    pieces apart; rows equal in them and in length may swap places. The pieces of a
    common length are numbered in ``salts`` parts, so no length makes a hot task.
    The table is written to the checkpoint folder first, since it is read twice.
    """
    checkpoint_root(pieces.sparkSession)
    salt = F.pmod(F.xxhash64(*key), F.lit(salts)).cast("int")
    rows = pieces.drop("sequence_id", "offset").withColumn("_salt", salt).checkpoint()
    counts = rows.groupBy("length", "_salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count")
    counts = counts.select("length", "_salt", before.alias("_before"), "count").checkpoint()
    histogram = {row.length: row.number for row in counts.groupBy("length").agg(F.sum("count").alias("number")).collect()}
    places = pieces.sparkSession.createDataFrame(
        plan(histogram, capacity), "_length long, _first long, _end long, _sequence long, _width long, _offset long")
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*key)) - 1 + F.col("_before")
    numbered = rows.join(F.broadcast(counts.drop("count")), ["length", "_salt"]).withColumn("_number", number)
    place = F.col("_number") - F.col("_first")
    # There are at most as many lengths as tokens in a sequence, so the plan stays small.
    return (numbered.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first"))
                          & (F.col("_number") < F.col("_end")))
            .withColumn("sequence_id", F.col("_sequence") + place % F.col("_width"))
            .withColumn("offset", F.col("_offset") + F.floor(place / F.col("_width")) * F.col("length"))
            .select(*rows.drop("_salt").columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_table(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents tokenised, cut and packed: a row for each piece, with a checksum of
    its ids. A null text is packed like an empty one, as its end token alone."""
    ids = encode(docs.select("doc_id", "text"), tokenizer or tokenizer_file())
    pieces = cut_pieces(ids).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])
