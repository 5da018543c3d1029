"""Pack documents into training sequences of several permitted lengths with little padding.

Lengths are UTF-8 bytes, the tokens of a byte-level model, unless another length is given. Documents
longer than the largest sequence are cut into pieces. Pieces are dealt at random into groups of a few
ten thousand, enough for a group to hold pieces of all lengths, and each group is packed by itself:

- longest pieces first, each into the open sequence that it fills best;
- if none has room, a new sequence opens. Each permitted length is filled on trial with the pieces still to
  come, and the one that costs least for each token then held is opened;
- in the end each sequence shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus, settled

CAPACITIES = (2048, 4096, 8192, 16384, 32768)
GROUP_PIECES = 20_000


def sequence_cost(capacity: int) -> float:
    """Work for one sequence: a part in proportion to its length and a part, attention, to its square."""
    return capacity + capacity ** 2 / 65536


def trial_fill(shorter: np.ndarray, start: int, capacity: int) -> int:
    """Tokens that a sequence of `capacity` holds if piece `start` and, again and again, the longest later piece that fits go in.

    `shorter` holds the negated lengths, longest piece first.
    """
    room, at = capacity + int(shorter[start]), start + 1
    while room and (at := max(at, int(np.searchsorted(shorter, -room)))) < len(shorter):
        room += int(shorter[at])
        at += 1
    return capacity - room


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, the piece's offset in it, and the final length of that sequence.

    Every length lies between 1 and the largest capacity. Equal lengths are placed in their given order.
    """
    sizes = sorted(capacities)
    price = [cost(c) for c in sizes]
    order = np.argsort(-lengths, kind="stable")
    shorter = -lengths[order]
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    room: dict[int, list[int]] = {}  # free length -> open sequences that have it
    free: list[int] = []  # the keys of room in order
    for turn, i in enumerate(order.tolist()):
        length = int(lengths[i])
        at = bisect_left(free, length)
        if at < len(free):
            left = free[at]
            chosen = room[left].pop()
            if not room[left]:
                del room[left], free[at]
        else:
            held = {size: trial_fill(shorter, turn, size) for size in sizes[bisect_left(sizes, length):]}
            # A sequence shrinks to its contents in the end, and is paid for at that length.
            left, chosen = min(held, key=lambda size: (price[bisect_left(sizes, held[size])] / held[size], size)), len(filled)
            filled.append(0)
        place[i], offset[i] = chosen, filled[chosen]
        filled[chosen] += length
        left -= length
        if left:
            if left not in room:
                insort(free, left)
                room[left] = []
            room[left].append(chosen)
    final = np.array(sizes)[np.searchsorted(sizes, np.array(filled, dtype=np.int64))] if filled else np.zeros(0, np.int64)
    return place, offset, final[place] if len(place) else final


def _pack_group(capacities: tuple[int, ...]) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        place, offset, capacity = best_fit(table.column("length").to_numpy(), capacities)
        sequence = (table.column("part").to_numpy().astype(np.int64) << 32) + place
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence)) \
            .append_column("offset", pa.array(offset)).append_column("capacity", pa.array(capacity, pa.int64()))
    return run


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, length: Column | None = None) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start and length within the document, and its place.

    `sequence_id`, `offset` and `capacity` say which sequence holds the piece, where it begins there, and how
    long the sequence is. Every token of every document lies in exactly one piece. Documents without
    tokens (null or empty text) give one row of length 0 with a null place. Repeated rows are packed once
    each. Other columns are ignored.
    """
    largest = max(capacities)
    size = F.coalesce((length if length is not None else F.octet_length("text")).cast("bigint"), F.lit(0).cast("bigint"))
    pieces = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), size.alias("size")) \
        .select("doc_id", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / largest) - 1, F.lit(0)).cast("int"))).alias("piece"))
    start = F.col("piece").cast("bigint") * largest
    pieces = settled(pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(largest), F.col("size") - start).alias("length"),
                                   F.xxhash64(F.monotonically_increasing_id()).alias("draw")))
    parts = -(-pieces.count() // GROUP_PIECES)
    packed = pieces.filter("length > 0").withColumn("part", F.pmod("draw", F.lit(max(parts, 1))).cast("int")).drop("draw") \
        .groupBy("part").applyInArrow(_pack_group(capacities), "doc_id bigint, piece int, start bigint, length bigint, "
                                                               "sequence_id bigint, offset bigint, capacity bigint")
    empty = pieces.filter("length = 0").drop("draw")
    return packed.unionByName(empty, allowMissingColumns=True)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of all documents into sequences."""
    return pack(read_corpus(spark, folder, "documents"))
