"""Shaping recommendation lists for storage and display.

A recommendation table has (user_id, book_id, score) rows, optionally with a
rank and a title. These operators dedupe stored lists, attach one title and
a rater count per book (never multiplying rows), label scores, number each
user's list and look lists up for requested users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.scores import score_band
from shelfwise.operators.ordering import rank_within_groups, top_k_per_group
from shelfwise.operators.prepare import distinct_keys
from shelfwise.operators.stats import book_stats
from shelfwise.session import cut_lineage


def list_order() -> list[Column]:
    """Order of a user's list: score descending, then book id."""
    return [F.desc("score"), F.asc("book_id")]


def best_per_pair(candidates: DataFrame) -> DataFrame:
    """One row per (user, book): its highest score."""
    return candidates.groupBy("user_id", "book_id").agg(F.max("score").alias("score"))


def top_k_lists(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best distinct books by score (ties by book id) with rank 1..k."""
    return top_k_per_group(best_per_pair(candidates), ["user_id"], list_order(), k).select(
        "user_id", "rank", "book_id", "score")


def flatten_recs(ranked: DataFrame, item_col: str = "book_id", score_col: str = "rating") -> DataFrame:
    """Arrays of (book, score) structs to ``user_id, rank, book_id, score`` rows.

    Each array is ordered by score descending and book id ascending first,
    so ranks do not depend on the order a model emitted ties in.
    """
    ordered = F.array_sort(
        F.col("recommendations"),
        lambda a, b: F.when(a[score_col] > b[score_col], -1).when(a[score_col] < b[score_col], 1)
        .when(a[item_col] < b[item_col], -1).when(a[item_col] > b[item_col], 1).otherwise(0),
    )
    return ranked.select("user_id", F.posexplode(ordered).alias("pos", "rec")).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item_col}").cast("bigint").alias("book_id"),
        F.col(f"rec.{score_col}").alias("score"),
    )


def one_title_per_book(ratings: DataFrame) -> DataFrame:
    """``book_id, title``: the smallest non-null title of each book (NULL if none)."""
    return ratings.groupBy("book_id").agg(F.min("title").alias("title"))


def attach_titles(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add one title per book; exactly one output row per input row."""
    return recs.join(cut_lineage(one_title_per_book(ratings)), "book_id", "left")


def book_rater_counts(ratings: DataFrame) -> DataFrame:
    """``book_id, rated_by_users``: the largest distinct-rater count over the book's titled groups."""
    return book_stats(ratings).groupBy("book_id").agg(F.max("rated_by_users").alias("rated_by_users"))


def attach_rater_counts(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``rated_by_users``, 0 for books without a titled group."""
    return recs.join(cut_lineage(book_rater_counts(ratings)), "book_id", "left").withColumn(
        "rated_by_users", F.coalesce(F.col("rated_by_users"), F.lit(0)).cast("bigint"))


def with_score_band(recs: DataFrame, high: float = 8.0, mid: float = 6.0) -> DataFrame:
    return recs.withColumn("band", score_band("score", high, mid))


def dedupe_recs(recs: DataFrame) -> DataFrame:
    """One row per (user, book): highest score and smallest non-null title."""
    return recs.groupBy("user_id", "book_id").agg(F.max("score").alias("score"), F.min("title").alias("title"))


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct non-null requested user ids."""
    return distinct_keys(requests, "user_id")


def lookup_user_recs(recs: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rows of requested users, unchanged; unknown users give nothing."""
    return recs.join(cut_lineage(requested_users(requests)), "user_id", "left_semi")


def rank_user_lists(recs: DataFrame) -> DataFrame:
    """Number every user's whole list 1, 2, ... by score descending, then book id.

    Lists have no length limit, so the numbering is skew-safe: a heavy
    user's list is spread over several tasks.
    """
    return rank_within_groups(recs, ["user_id"], list_order(), "rank")


def user_recommendation_view(recs: DataFrame, ratings: DataFrame, requests: DataFrame,
                             high: float = 8.0, mid: float = 6.0) -> DataFrame:
    """Requested users' lists with rank, title, rater count, score and band."""
    mine = dedupe_recs(lookup_user_recs(recs, requests))
    ranked = rank_user_lists(mine)
    view = with_score_band(attach_rater_counts(ranked, ratings), high, mid)
    return view.select("user_id", "rank", "book_id", "title", "rated_by_users", "score", "band")


def request_coverage(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per UTC day of ``requested_at``: requests, blank ones, unknown users and the share served.

    A request is served when its user has at least one rating, so the list
    page is not empty. Known users come from a distinct-users table joined
    to the requests (sized at run time by adaptive execution).
    """
    known = cut_lineage(distinct_keys(ratings, "user_id")).withColumn("_known", F.lit(True))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("requested_at")) / F.lit(86400)).cast("int"))
    # Blank requests match nobody, so they stay out of the join.
    per_user = requests.where("user_id IS NOT NULL").join(known, "user_id", "left").unionByName(
        requests.where("user_id IS NULL"), allowMissingColumns=True)
    tagged = per_user.select(
        day.alias("day"),
        F.col("user_id").isNull().alias("_blank"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("_served"),
    )
    counted = tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("_blank"), 1)).alias("n_blank"),
        F.count(F.when(~F.col("_blank") & ~F.col("_served"), 1)).alias("n_unknown_user"),
        F.count(F.when(F.col("_served"), 1)).alias("n_served"),
    )
    return counted.withColumn("served_share", F.col("n_served") / F.col("n_requests"))
