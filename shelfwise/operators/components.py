"""Connected components of a link table, as Spark jobs.

Alternating star contraction: every node's larger neighbours move to its
smallest neighbour, then every node's smaller neighbours do. Links only ever
shrink towards a star around each component's smallest node, in a number of
rounds that grows with the logarithm of the longest chain. Only aggregated
tables are joined back, materialized first so that Spark can split a hot
node's links over many tasks. Nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def _smallest(links: DataFrame) -> DataFrame:
    return cut_lineage(links.groupBy("u").agg(F.min("v").alias("low")))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of one type), root being the smallest node reachable.

    Self-links and rows with a null are ignored; repeated links do no harm. An
    empty table gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns)
    links = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct())
    signature = _signature(links)
    while signature[0]:
        both = links.union(links.select("v", "u"))
        low = _smallest(both).select("u", F.least("u", "low").alias("low"))
        large = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = cut_lineage(large.distinct())
        low = _smallest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        links = cut_lineage(small.union(low).distinct())
        before, signature = signature, _signature(links)
        if before == signature:
            break
    roots = links.select("v").distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
