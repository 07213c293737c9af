"""Jobs behind the query front end: statistics, leaderboards and title search."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import prepare as P
from shelfwise.operators import quality as Q
from shelfwise.operators import readers as R
from shelfwise.operators import search as S
from shelfwise.operators import search_history as H
from shelfwise.operators import stats as T
from shelfwise.operators import title_search as W
from shelfwise.session import cut_lineage, new_work_dir
from shelfwise.sources.tables import (
    read_book_catalog, read_book_ratings, read_rating_lines, read_search_users, read_title_searches,
)

log = logging.getLogger(__name__)

DEFAULT_QUERY = "harbor"
DEFAULT_LITERAL = "(Book 1)"
DEFAULT_BOOK = 1


def book_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters and mean rating per (book, title)."""
    return T.book_stats(read_book_ratings(spark, folder))


def most_rated_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the most distinct raters."""
    return T.most_rated_books(T.book_stats(read_book_ratings(spark, folder)), k)


def highest_rated_books(spark: SparkSession, folder: str, k: int = 10, min_raters: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among groups with at least ``min_raters`` raters."""
    return T.highest_rated_books(T.book_stats(read_book_ratings(spark, folder)), k, min_raters)


def popular_leaderboards(spark: SparkSession, folder: str, k: int = 10, min_raters: int = 20) -> DataFrame:
    """Both leaderboards from one shared statistics table."""
    return T.leaderboards(T.book_stats(read_book_ratings(spark, folder)), k, min_raters)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Per (book, title): estimated distinct raters and the exact mean rating."""
    return T.approx_book_stats(read_book_ratings(spark, folder))


def approx_most_rated_books(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the most raters by estimate."""
    return T.approx_most_rated_books(read_book_ratings(spark, folder), k)


def book_title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Book ids carried under two or more titles, with rows and users."""
    return Q.book_title_variants(read_book_ratings(spark, folder))


def title_match_stats(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """All groups whose title matches the search pattern, with raters and mean rating."""
    q = S.normalize_query(spark, query)
    return S.title_match_stats(read_book_ratings(spark, folder), q)


def title_match_stats_literal(spark: SparkSession, folder: str, text: str = DEFAULT_LITERAL) -> DataFrame:
    """All groups whose title contains the text literally, ignoring case."""
    t = (text or "").strip()
    if not t:
        raise ValueError("the search text is blank")
    return S.title_match_stats_literal(read_book_ratings(spark, folder), t)


def search_target_book(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """The matching group that anchors the search page (one row, or none)."""
    q = S.normalize_query(spark, query)
    stats = S.title_match_stats(read_book_ratings(spark, folder), q)
    return S.target_book(stats).select("book_id", "title", "rating_count", "avg_rating")


def search_top_matches(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The ``k`` matching groups with the most distinct raters."""
    q = S.normalize_query(spark, query)
    return S.top_matches(S.title_match_stats(read_book_ratings(spark, folder), q), k)


def search_high_raters(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, k: int = 10,
                       min_rating: float = 8.0) -> DataFrame:
    """The target book's ``k`` highest ratings of at least ``min_rating``."""
    return S.search_report(read_book_ratings(spark, folder), query, k, min_rating).high_raters


def search_also_liked(spark: SparkSession, folder: str, query: str = DEFAULT_QUERY, k: int = 10,
                      min_rating: float = 8.0) -> DataFrame:
    """The ``k`` other books the target's high raters liked most."""
    return S.search_report(read_book_ratings(spark, folder), query, k, min_rating).also_liked


def high_raters_of_book(spark: SparkSession, folder: str, book: int = DEFAULT_BOOK,
                        min_rating: float = 8.0) -> DataFrame:
    """Every rating of at least ``min_rating`` given to ``book`` (any title)."""
    ratings = read_book_ratings(spark, folder)
    return ratings.where((F.col("book_id") == F.lit(book)) & (F.col("rating") >= min_rating)).select(
        "user_id", "rating")


def co_liked_book_stats(spark: SparkSession, folder: str, book: int = DEFAULT_BOOK,
                        min_rating: float = 8.0) -> DataFrame:
    """For one book, every other group its likers also liked."""
    return S.co_liked_book_stats(read_book_ratings(spark, folder), book, min_rating)


def similar_books(spark: SparkSession, folder: str, book: int = DEFAULT_BOOK, k: int = 10,
                  min_rating: float = 8.0) -> DataFrame:
    """For one book, the ``k`` other groups most liked by its likers."""
    return S.similar_books(read_book_ratings(spark, folder), book, k, min_rating)


def also_liked_all_books(spark: SparkSession, folder: str, k: int = 10, min_rating: float = 8.0) -> DataFrame:
    """For every liked book, the ``k`` other books its likers liked most."""
    return S.also_liked_all_books(read_book_ratings(spark, folder), k, min_rating)


def search_query_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged search as blank, invalid, no_match or matched, with its group count."""
    return S.search_query_outcomes(read_title_searches(spark, folder), read_book_ratings(spark, folder))


def batch_search_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The target book of every valid logged search that matches."""
    return S.batch_search_targets(read_title_searches(spark, folder), read_book_ratings(spark, folder))


def batch_search_top_matches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` top matching groups of every valid logged search."""
    return S.batch_search_top_matches(read_title_searches(spark, folder), read_book_ratings(spark, folder), k)


def batch_search_also_liked(spark: SparkSession, folder: str, k: int = 10, min_rating: float = 8.0) -> DataFrame:
    """The also-liked list of every valid logged search."""
    return S.batch_search_also_liked(read_title_searches(spark, folder), read_book_ratings(spark, folder),
                                     k, min_rating)


def search_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per day and outcome, to follow search quality over time."""
    return S.search_volume_by_day(read_title_searches(spark, folder), read_book_ratings(spark, folder))


def title_search_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the word index of all titles, so that literal searches can join on words, and return it."""
    path = output or new_work_dir(spark, "title-words")
    S.title_word_index(read_book_ratings(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _explicit(spark: SparkSession, folder: str) -> DataFrame:
    return P.explicit_ratings(P.coerce_rating_lines(read_rating_lines(spark, folder)))


def ranked_title_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The titles that fit every logged search's words best, rare words and short titles first."""
    return W.ranked_title_search(read_title_searches(spark, folder), read_book_ratings(spark, folder), k)


def misspelt_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """The titles meant by every logged search, with up to two typing errors."""
    return W.misspelt_title_search(read_title_searches(spark, folder), read_book_ratings(spark, folder))


def search_results_as_of(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every logged search replayed with the ratings given until that moment."""
    return H.search_results_as_of(read_title_searches(spark, folder), _explicit(spark, folder),
                                  P.clean_catalog(read_book_catalog(spark, folder)), k)


def searches_followed_by_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """For each search by a signed-in user, the matching books that the user rated afterwards."""
    return S.searches_followed_by_ratings(read_title_searches(spark, folder), read_search_users(spark, folder),
                                          _explicit(spark, folder),
                                          P.clean_catalog(read_book_catalog(spark, folder)))


def similar_readers(spark: SparkSession, folder: str, min_rating: float = 8.0, min_similarity: float = R.MIN_SIMILARITY,
                    report: str | None = None) -> DataFrame:
    """Pairs of users who like largely the same books.

    How many of the similar pairs are found is measured on some of the users;
    the figures are logged and stored as a one-row table in ``report``.
    """
    liked = cut_lineage(R.likes(read_book_ratings(spark, folder), min_rating))
    found = cut_lineage(R.similar_readers(liked, min_similarity))
    path = report or new_work_dir(spark, "similar-readers-report")
    R.found_share(liked, found, min_similarity).write.mode("overwrite").parquet(path)
    measured = spark.read.parquet(path).first()
    log.info("similar readers: %s of %s measured pairs found; report in %s", measured["n_found"], measured["n_pairs"], path)
    return found


def reading_order_patterns(spark: SparkSession, folder: str, min_users: int = 20, min_share: float = 0.01) -> DataFrame:
    """Books that readers usually take up one after another."""
    return R.reading_order_patterns(_explicit(spark, folder), min_users, min_share)
