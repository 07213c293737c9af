"""Every job with an exact answer equals its reference SQL, on regular and odd tables."""

import os

import pytest

from shelfwise.plans import discovery, exports, preparation, streams, training
from shelfwise.plans import discovery_sql, exports_sql, preparation_sql, streams_sql, training_sql
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = {
    "coerce_rating_lines": (preparation.coerce_rating_lines, preparation_sql.COERCE_RATING_LINES_SQL),
    "rejected_rating_lines": (preparation.rejected_rating_lines, preparation_sql.REJECTED_RATING_LINES_SQL),
    "explicit_ratings": (preparation.explicit_ratings, preparation_sql.EXPLICIT_RATINGS_SQL),
    "user_rating_counts": (preparation.user_rating_counts, preparation_sql.USER_RATING_COUNTS_SQL),
    "active_user_ratings": (preparation.active_user_ratings, preparation_sql.ACTIVE_USER_RATINGS_SQL),
    "book_rating_counts": (preparation.book_rating_counts, preparation_sql.BOOK_RATING_COUNTS_SQL),
    "supported_ratings": (preparation.supported_ratings, preparation_sql.SUPPORTED_RATINGS_SQL),
    "dense_book_ids": (preparation.dense_book_ids, preparation_sql.DENSE_BOOK_IDS_SQL),
    "users_below_min_after_filter": (preparation.users_below_min_after_filter,
                                     preparation_sql.USERS_BELOW_MIN_AFTER_FILTER_SQL),
    "clean_catalog": (preparation.clean_catalog, preparation_sql.CLEAN_CATALOG_SQL),
    "prepare_book_ratings": (preparation.prepare_book_ratings, preparation_sql.PREPARE_BOOK_RATINGS_SQL),
    "prepare_stage_counts": (preparation.prepare_stage_counts, preparation_sql.PREPARE_STAGE_COUNTS_SQL),
    "rating_value_distribution": (preparation.rating_value_distribution,
                                  preparation_sql.RATING_VALUE_DISTRIBUTION_SQL),
    "repeated_rating_lines": (preparation.repeated_rating_lines, preparation_sql.REPEATED_RATING_LINES_SQL),
    "late_rating_lines": (preparation.late_rating_lines, preparation_sql.LATE_RATING_LINES_SQL),
    "uncatalogued_isbns": (preparation.uncatalogued_isbns, preparation_sql.UNCATALOGUED_ISBNS_SQL),
    "catalog_isbn_conflicts": (preparation.catalog_isbn_conflicts, preparation_sql.CATALOG_ISBN_CONFLICTS_SQL),
    "monthly_rating_trend": (preparation.monthly_rating_trend, preparation_sql.MONTHLY_RATING_TREND_SQL),
    "rating_cube": (preparation.rating_cube, preparation_sql.RATING_CUBE_SQL),
    "book_stats": (discovery.book_stats, discovery_sql.BOOK_STATS_SQL),
    "most_rated_books": (discovery.most_rated_books, discovery_sql.MOST_RATED_BOOKS_SQL),
    "highest_rated_books": (discovery.highest_rated_books, discovery_sql.HIGHEST_RATED_BOOKS_SQL),
    "popular_leaderboards": (discovery.popular_leaderboards, discovery_sql.POPULAR_LEADERBOARDS_SQL),
    "book_title_variants": (discovery.book_title_variants, discovery_sql.BOOK_TITLE_VARIANTS_SQL),
    "title_match_stats": (discovery.title_match_stats, discovery_sql.TITLE_MATCH_STATS_SQL),
    "title_match_stats_literal": (discovery.title_match_stats_literal, discovery_sql.TITLE_MATCH_STATS_LITERAL_SQL),
    "search_target_book": (discovery.search_target_book, discovery_sql.SEARCH_TARGET_BOOK_SQL),
    "search_top_matches": (discovery.search_top_matches, discovery_sql.SEARCH_TOP_MATCHES_SQL),
    "search_high_raters": (discovery.search_high_raters, discovery_sql.SEARCH_HIGH_RATERS_SQL),
    "search_also_liked": (discovery.search_also_liked, discovery_sql.SEARCH_ALSO_LIKED_SQL),
    "high_raters_of_book": (discovery.high_raters_of_book, discovery_sql.HIGH_RATERS_OF_BOOK_SQL),
    "co_liked_book_stats": (discovery.co_liked_book_stats, discovery_sql.CO_LIKED_BOOK_STATS_SQL),
    "similar_books": (discovery.similar_books, discovery_sql.SIMILAR_BOOKS_SQL),
    "also_liked_all_books": (discovery.also_liked_all_books, discovery_sql.ALSO_LIKED_ALL_BOOKS_SQL),
    "holdout_split_hash": (training.holdout_split_hash, training_sql.HOLDOUT_SPLIT_HASH_SQL),
    "als_input_ratings": (training.als_input_ratings, training_sql.ALS_INPUT_RATINGS_SQL),
    "relevant_items": (training.relevant_items, training_sql.RELEVANT_ITEMS_SQL),
    "baseline_holdout_report": (training.baseline_holdout_report, training_sql.BASELINE_HOLDOUT_REPORT_SQL),
    "request_coverage": (training.request_coverage, training_sql.REQUEST_COVERAGE_SQL),
    "csv_roundtrip_book_ratings": (exports.csv_roundtrip_book_ratings, exports_sql.CSV_ROUNDTRIP_BOOK_RATINGS_SQL),
    "stream_clean_rating_lines": (streams.stream_clean_rating_lines, streams_sql.STREAM_CLEAN_RATING_LINES_SQL),
    "stream_book_rating_counts": (streams.stream_book_rating_counts, streams_sql.STREAM_BOOK_RATING_COUNTS_SQL),
    "stream_daily_rating_counts": (streams.stream_daily_rating_counts, streams_sql.STREAM_DAILY_RATING_COUNTS_SQL),
    "stream_reading_sessions": (streams.stream_reading_sessions, streams_sql.STREAM_READING_SESSIONS_SQL),
    "incremental_book_stats": (streams.incremental_book_stats, streams_sql.INCREMENTAL_BOOK_STATS_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    problem = diff(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))
    assert problem is None, problem
