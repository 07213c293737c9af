"""Cut documents into shards of nearly equal bytes with a histogram sort.

Documents are ordered by a two-part key: a hash of the text, then a hash of id
and text, so equal texts lie side by side. To find the keys that end each
shard, exact bytes are counted below a row of candidate boundaries, in all
partitions at once. Around each target the gap between two neighbouring
candidates is then probed more finely, until some boundary is within
tolerance of its target. Only these counts reach the driver: a few hundred
per shard and round. The documents themselves move once, when all boundaries
are known.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

PROBE_BITS = 8
KEY_BITS = 128


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the 128-bit key (columns ``k1, k2``, as signed numbers) as two numbers."""
    first = F.shiftright("k1", max(0, 64 - bits))
    second = F.shiftright("k2", KEY_BITS - bits) if bits > 64 else F.lit(0).cast("bigint")
    return F.struct(first.alias("a"), second.alias("b"))


def splitters(keys: DataFrame, shards: int, tolerance: float = 0.001) -> list[tuple[int, int]]:
    """The first key ``(k1, k2)`` of shards 1, 2, ... from rows of ``k1, k2, size``.

    Each boundary leaves the bytes below it within ``tolerance`` times a
    shard's share of the exact target, or is as near as whole keys allow.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    # Per boundary: the key prefix of the gap that holds its target, and the exact bytes below that gap.
    gaps = {n: (None, 0) for n in range(1, shards)}
    found: dict[int, tuple[int, int]] = {}
    bits = 0
    while gaps and total:
        inside = None if bits == 0 else _prefix(bits).isin(
            [F.struct(F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b"))
             for a, b in sorted({gap for gap, _ in gaps.values()})])
        part = keys if inside is None else keys.where(inside)
        above, bits = bits, bits + PROBE_BITS
        probes = part.groupBy(_prefix(bits).alias("bin"), *([_prefix(above).alias("gap")] if above else [])).agg(
            F.sum("size").alias("size"))
        counts: dict = {}
        for row in sorted(probes.collect(), key=lambda r: tuple(r["bin"])):
            counts.setdefault(tuple(row["gap"]) if above else None, []).append((tuple(row["bin"]), row["size"]))
        for n, (gap, below) in list(gaps.items()):
            target = n * share
            for bin_, size in counts[gap]:
                if below + size > target:
                    break
                below += size
            up = below + size
            nearest = min(target - below, up - target)
            if nearest <= tolerance * share or bits == KEY_BITS:
                found[n] = _first_key(bin_, bits, after=up - target < target - below)
                del gaps[n]
            else:
                gaps[n] = (bin_, below)
    return [found[n] for n in sorted(found)]


def _first_key(prefix: tuple[int, int], bits: int, after: bool) -> tuple[int, int]:
    """The smallest key with this prefix, or the smallest key above all of them."""
    low, top = -(1 << 63), (1 << 63)
    if bits <= 64:
        first = (prefix[0] + after) << (64 - bits)
        return (first, low) if first < top else (top - 1, top - 1)
    second = (prefix[1] + after) << (KEY_BITS - bits)
    return (prefix[0], second) if second < top else (prefix[0] + 1, low)


def _shard_of(bounds: Sequence[tuple[int, int]]) -> Column:
    """How many boundaries are at or below a row's key, by halving: about log2(shards) comparisons a row."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        a, b = bounds[mid]
        below = (F.col("k1") < a) | ((F.col("k1") == a) & (F.col("k2") < b))
        return F.when(below, search(lo, mid)).otherwise(search(mid + 1, hi))
    return search(0, len(bounds)).cast("int")


def shard_documents(docs: DataFrame, shards: int = 24, overhead_bytes: int = 8, tolerance: float = 0.001) -> DataFrame:
    """``doc, size, shard, slot`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``doc`` is the whole input row as a struct. ``size`` is the text's UTF-8
    bytes plus ``overhead_bytes``; a null text has none of its own. Shards
    have nearly equal total size: they differ by the tolerance, or by one
    document where documents are larger than that. ``slot`` numbers a shard's
    documents from 0 without gaps, in a shuffled order that reruns repeat.
    Rows with the same id and text stay in one shard. With fewer documents
    than shards, some shards are empty.
    """
    text, id_ = docs["text"], docs["doc_id"]
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead_bytes).cast("bigint").alias("size"),
        F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), id_, text).alias("k2"))
    keys = cut_lineage(rows.select("k1", "k2", "size"))
    shard = _shard_of(splitters(keys, shards, tolerance))
    # A shard is numbered in slices, each small enough for one task whatever the number of documents.
    slices = max(1, math.isqrt(keys.count()) // shards)
    slice_ = F.pmod("k2", F.lit(slices))
    sizes = keys.groupBy(shard.alias("s"), slice_.alias("c")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("s").orderBy("c")) - F.col("n")
    offsets = cut_lineage(sizes.select("s", "c", before.alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("k2", "k1", "size"))
    placed = rows.withColumn("shard", shard).withColumn("slice", slice_).withColumn("nth", within)
    placed = placed.join(offsets, (F.col("shard") == F.col("s")) & (F.col("slice") == F.col("c")))
    return placed.select("doc", "size", "shard", (F.col("offset") + F.col("nth") - 1).cast("bigint").alias("slot"))
