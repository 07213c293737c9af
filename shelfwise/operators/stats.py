"""Per-book statistics and the leaderboards built on them.

Groups are (book_id, title) over rows with a non-null title: a book listed
under two titles has two groups. ``rated_by_users`` counts distinct users
(rows with a null rating included) and ``avg_rating`` is the mean of the
non-null ratings over rows, repeats counted, in double precision.

The distinct count is planned as two aggregations (by group and user, then
by group), both with partial aggregation, so a bestseller's rows are
combined in every map task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import top_k


def book_stats(ratings: DataFrame, count_name: str = "rated_by_users") -> DataFrame:
    """``book_id, title, rated_by_users, avg_rating`` per (book, title) group."""
    return (
        ratings.where(F.col("title").isNotNull())
        .groupBy("book_id", "title")
        .agg(F.countDistinct("user_id").alias(count_name), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    )


def most_rated_books(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` groups with the most distinct raters, ties by book and title."""
    order = [F.desc("rated_by_users"), F.asc("book_id"), F.asc("title")]
    return top_k(stats, order, k).select("rank", "book_id", "title", "rated_by_users", "avg_rating")


def highest_rated_books(stats: DataFrame, k: int = 10, min_raters: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among groups with at least ``min_raters`` distinct raters."""
    eligible = stats.where((F.col("rated_by_users") >= min_raters) & F.col("avg_rating").isNotNull())
    order = [F.desc("avg_rating"), F.asc("book_id"), F.asc("title")]
    return top_k(eligible, order, k).select("rank", "book_id", "title", "rated_by_users", "avg_rating")


def leaderboards(stats: DataFrame, k: int = 10, min_raters: int = 20) -> DataFrame:
    """Both boards in one table, tagged 'most_rated' and 'highest_rated'."""
    most = most_rated_books(stats, k).withColumn("board", F.lit("most_rated"))
    best = highest_rated_books(stats, k, min_raters).withColumn("board", F.lit("highest_rated"))
    cols = ["board", "rank", "book_id", "title", "rated_by_users", "avg_rating"]
    return most.select(cols).unionByName(best.select(cols))


def approx_book_stats(ratings: DataFrame, rsd: float = 0.03) -> DataFrame:
    """``book_stats`` with a HyperLogLog estimate of distinct raters.

    One aggregation with fixed-size sketches per group instead of a shuffle
    of (book, user) pairs. With ``rsd=0.03`` small groups are counted almost
    exactly and large ones within a few percent.
    """
    return (
        ratings.where(F.col("title").isNotNull())
        .groupBy("book_id", "title")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_raters"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )


def approx_most_rated_books(ratings: DataFrame, k: int = 10, rsd: float = 0.03) -> DataFrame:
    """Top ``k`` groups by estimated distinct raters."""
    order = [F.desc("approx_raters"), F.asc("book_id"), F.asc("title")]
    return top_k(approx_book_stats(ratings, rsd), order, k).select("rank", "book_id", "title", "approx_raters")
