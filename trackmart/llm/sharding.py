"""Shards of equal length by a consistent-hash ring with bounded loads.

Each shard owns many points of a ring.  A document falls on one arc of the
ring by its hash and belongs to the shard at the arc's end.  A shard takes no
more than its share; what overflows goes on clockwise to the next shard with
room.  Only the counts per arc, whose number is fixed, are placed by one
process; Spark then hands each document its shard and slot.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, Window, functions as F

#: Arcs of the ring, and points of each shard on it.
ARCS, POINTS = 1 << 13, 128


def place(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (arc, first, end, shard, slot) that cover every arc's documents 0 to count - 1.

    The documents ``first`` to ``end`` - 1 of the arc take the shard's slots from ``slot`` on.
    """
    def point(shard: int, k: int) -> int:
        return int.from_bytes(blake2b(f"{shard}:{k}".encode(), digest_size=8).digest()) % ARCS

    ring = sorted((point(s, k), s) for s in range(shards) for k in range(POINTS))
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots, pieces, waiting = [0] * shards, [], []

    def settle(arc: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard])
        if n:
            pieces.append((arc, first, first + n, shard, slots[shard]))
            room[shard] -= n
            slots[shard] += n
        return first + n

    # First every shard takes what falls to it, then the rest moves on clockwise.
    for arc, n in sorted(counts.items()):
        at = bisect_left(ring, (arc, -1)) % len(ring)
        first = settle(arc, 0, n, ring[at][1])
        if first < n:
            waiting.append((arc, first, n, at + 1))
    for arc, first, n, at in waiting:
        while first < n:
            first = settle(arc, first, n, ring[at % len(ring)][1])
            at += 1
    return pieces


def assign(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    The law is ``rows``: the shards' lengths differ by one at most, so that
    ``grown_shard`` is null.  Slots count from 0 in each shard without gaps.
    ``size`` is the text's bytes plus 16; a null text has none and the checksum
    0.  Repeated rows take slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    d = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    d = d.withColumn("hash", F.xxhash64("doc_id", "text_crc32")).withColumn("arc", F.pmod("hash", F.lit(ARCS)).cast("int"))
    counts = {r.arc: r["count"] for r in d.groupBy("arc").count().collect()}  # at most ARCS rows
    pieces = docs.sparkSession.createDataFrame(place(counts, shards), "arc int, first long, end long, shard int, base long")
    # At most one piece for each arc and one more for each time that a shard fills up, whatever the number of documents.
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("hash", "doc_id", "size")) - 1
    return (d.withColumn("rank", rank).join(F.broadcast(pieces), "arc").where("rank >= first and rank < end")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("base") + F.col("rank") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
