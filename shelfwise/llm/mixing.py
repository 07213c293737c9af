"""Mix document sources to target weights.

The mix is a sequence of equal-sized blocks of words. Sainte-Laguë
apportionment hands the blocks to sources: block ``k`` of a source with target
``t`` has quotient ``t / (2k - 1)``, and a mix of ``n`` blocks takes the ``n``
highest quotients. Because a longer mix only adds blocks, cutting the mix into
output shards gives each shard whole numbers of blocks per source, and every
run of shards from the first is itself mixed to the weights.

Which words fill a source's blocks is a seeded choice: its documents are put
in an order fixed by a keyed hash and laid end to end, and the blocks cover
that stream from its start, going round again when the quota exceeds it.

Only tables with one row per source, or per source and slice, are ever ordered
as a whole. Slices are hash buckets, about as many as each holds documents, so
both the rows of a slice and the list of slices stay small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import word_count
from shelfwise.session import cut_lineage

BLOCK_WORDS = 64
SEED = 20240601


def _by_source() -> Column:
    return F.asc_nulls_last("source")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order (null last) get the weights in turn. Together
    they share ``share`` times all words. No target exceeds ``max_repeat``
    times its source; what a source cannot take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    place = F.row_number().over(Window.orderBy(_by_source())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int") + 1)
    everything = Window.partitionBy()
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeat))
    sources = sources.withColumn("total", share * F.sum("source_size").over(everything))
    # Sources fill up in the order of most / weight. The level is what a unit of weight would get
    # if all earlier sources were full: it rises while sources do fill up, then falls again.
    fill = Window.orderBy(F.col("most") / F.col("weight"), _by_source())
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("total") - full) / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return sources.select("source", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = 1) -> DataFrame:
    """``source, shard, blocks``: whole blocks of every source in every output shard.

    The first ``s`` shards together hold the ``n * s / shards`` highest
    quotients ``target / (2k - 1)``. Quotients above an upper divisor are
    certainly among them and are counted; only the few between it and a lower
    divisor, some per source, are listed and ranked.
    """
    whole = Window.partitionBy("upto")
    rows = targets.where("target > 0").select("source", "target", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("upto"))
    total, sources = F.sum("target").over(whole), F.count(F.lit(1)).over(whole)
    rows = rows.withColumn("house", F.round(total / block_words * F.col("upto") / shards))
    rows = rows.withColumn("sure", F.greatest(F.lit(0.0), F.round(
        F.col("target") * F.greatest(F.lit(0.0), F.col("house") - sources / 2) / total) - 1))
    rows = rows.withColumn("perhaps", F.round(F.col("target") * (F.col("house") + sources / 2) / total) + 1)
    rows = rows.withColumn("open", F.col("house") - F.sum("sure").over(whole))
    nth = F.explode(F.sequence((F.col("sure") + 1).cast("bigint"), F.col("perhaps").cast("bigint")))
    listed = rows.withColumn("k", nth).withColumn("quotient", F.col("target") / (2 * F.col("k") - 1))
    rank = F.row_number().over(whole.orderBy(F.desc("quotient"), _by_source(), "k"))
    upto = listed.withColumn("won", (rank <= F.col("open")).cast("bigint")).groupBy("source", "upto").agg(
        (F.first("sure") + F.sum("won")).cast("bigint").alias("blocks"))
    earlier = F.lag("blocks", 1, 0).over(Window.partitionBy("source").orderBy("upto"))
    return upto.select("source", (F.col("upto") - 1).alias("shard"), (F.col("blocks") - earlier).alias("blocks"))


def _overlap(start: Column, size: Column, end: Column) -> Column:
    """Words of ``[start, start + size)`` before ``end``."""
    return F.greatest(F.lit(0), F.least(size, end - start)).cast("bigint")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeat: int = 2,
        block_words: int = BLOCK_WORDS, seed: int = SEED, shards: int = 1) -> DataFrame:
    """What the mix takes of each document: ``doc, size, source_size, target, first_pass, second_pass, pieces``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``doc`` is the whole
    input row as a struct, so its columns cannot clash. ``first_pass`` counts
    the words taken from the document's start, ``second_pass`` those taken
    again when the source's stream is used a second time. A source's words
    differ from its target by less than a block. Null and wordless texts have
    size 0 and are never taken; equal rows may be taken differently only when
    the end of the mix falls among them. ``max_repeat`` is 1 or 2.

    ``pieces`` tells which output shard the words go to, as an array of
    ``shard, words``. A source's blocks fill its quota in the first shard, then
    that in the next, so every shard is mixed to the weights. A document is in
    more than one shard where a quota ends inside it or it is taken twice.
    """
    if max_repeat not in (1, 2):
        raise ValueError("max_repeat must be 1 or 2")
    slices = max(1, math.isqrt(docs.count()))
    place = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["source"].alias("source"),
                       word_count(docs["text"]).alias("size"), place.alias("place"))
    rows = rows.withColumn("slice", F.pmod("place", F.lit(slices)))
    cells = cut_lineage(rows.groupBy("source", "slice").agg(F.sum("size").cast("bigint").alias("size")))
    targets = cut_lineage(source_targets(cells, weights, share, max_repeat))
    quota = block_quotas(targets, block_words, shards).groupBy("source").agg(
        (F.sum("blocks") * block_words).alias("quota"),
        F.array_sort(F.collect_list(F.struct("shard", (F.col("blocks") * block_words).alias("words")))).alias("by_shard"))
    # Where each shard's part of the source's stream begins and ends.
    end = lambda shard: F.aggregate(F.slice("by_shard", 1, shard + 1), F.lit(0).cast("bigint"), lambda sum_, s: sum_ + s["words"])
    parts = F.transform("by_shard", lambda s: F.struct(
        s["shard"].alias("shard"), (end(s["shard"]) - s["words"]).alias("begin"), end(s["shard"]).alias("end")))
    quota = quota.select("source", "quota", parts.alias("parts"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slice")) - F.col("size")
    plan = targets.alias("t").join(quota.alias("q"), F.col("t.source").eqNullSafe(F.col("q.source")), "left")
    plan = plan.select("t.*", F.coalesce("quota", F.lit(0)).alias("quota"), "parts")
    cells = cells.select("source", "slice", before.alias("offset")).alias("c")
    cells = cells.join(plan.alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")))
    cells = cut_lineage(cells.select(F.col("c.source").alias("cell_source"), F.col("slice").alias("cell_slice"),
                                     "offset", "source_size", "target", "quota", "parts"))
    inside = Window.partitionBy("source", "slice").orderBy("place", "size")
    start = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = rows.withColumn("start", start).join(
        cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("slice") == F.col("cell_slice")))
    at = F.col("start") + F.col("offset")
    again = _overlap(at + F.col("source_size"), F.col("size"), F.col("quota")) if max_repeat > 1 else F.lit(0).cast("bigint")

    def words_in(part: Column) -> Column:
        passes = [at] if max_repeat == 1 else [at, at + F.col("source_size")]
        return sum((_overlap(p, F.col("size"), part["end"]) - _overlap(p, F.col("size"), part["begin"]) for p in passes), F.lit(0))

    pieces = F.filter(F.transform(F.coalesce("parts", F.array()), lambda part: F.struct(
        part["shard"].alias("shard"), words_in(part).cast("bigint").alias("words"))), lambda piece: piece["words"] > 0)
    return rows.select("doc", "size", "source_size", "target", _overlap(at, F.col("size"), F.col("quota")).alias("first_pass"),
                       again.alias("second_pass"), pieces.alias("pieces"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time a document is taken, with all its columns.

    The document at the end of a source's quota is cut after the words taken,
    with single spaces between them.
    """
    words = F.filter(F.split("doc.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = mix(docs, **options)
    taken = rows.select("doc", "size", F.explode(F.array("first_pass", "second_pass")).alias("taken")).where("taken > 0")
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(words, 1, F.col("taken").cast("int")), " "))
    return taken.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
