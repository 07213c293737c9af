"""Recommendation shaping on made-up lists: bands, rater counts, dedupe, lookups, ranks."""

from pyspark.sql import functions as F

from shelfwise.operators import recommendations as R
from shelfwise.operators import search as S

RATINGS = [  # user, book, rating, title -- made up for the test
    (1, 10, 9.0, "A"), (2, 10, 7.0, "A"), (2, 10, 7.0, "A (Reissue)"), (3, 11, 5.0, None),
    (3, 12, 6.0, "C"), (1, 12, 7.0, "C"),
]


def test_score_bands_use_unrounded_scores(spark):
    recs = spark.createDataFrame([(1, 1, 8.0), (1, 2, 7.9996), (1, 3, 6.0), (1, 4, 5.99)],
                                 "user_id bigint, book_id bigint, score double")
    bands = {r.book_id: r.band for r in R.with_score_band(recs).collect()}
    assert bands == {1: "green", 2: "yellow", 3: "yellow", 4: "red"}


def test_rater_counts_and_titles_never_multiply_rows(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, book_id bigint, rating float, title string")
    recs = spark.createDataFrame([(5, 10, 1.0), (5, 11, 2.0), (5, 99, 3.0)],
                                 "user_id bigint, book_id bigint, score double")
    counts = {r.book_id: r.rated_by_users for r in R.attach_rater_counts(recs, ratings).collect()}
    assert counts == {10: 2, 11: 0, 99: 0}
    titled = {r.book_id: r.title for r in R.attach_titles(recs, ratings).collect()}
    assert titled == {10: "A", 11: None, 99: None}


def test_dedupe_lookup_and_rank(spark):
    stored = spark.createDataFrame(
        [(1, 10, 5.0, "B"), (1, 10, 5.0, "A"), (1, 11, 7.0, None), (1, 12, 7.0, "C"), (2, 10, 1.0, "A")],
        "user_id bigint, book_id bigint, score double, title string")
    requests = spark.createDataFrame([(1, 1), (2, None), (3, 42), (4, 1)], "request_id bigint, user_id bigint")
    view = R.user_recommendation_view(stored, stored.withColumnRenamed("score", "rating"), requests).collect()
    assert sorted((r.rank, r.book_id, r.title) for r in view) == [(1, 11, None), (2, 12, "C"), (3, 10, "A")]
    assert R.lookup_user_recs(stored, requests.where(F.col("user_id") == 42)).count() == 0


def test_target_without_high_raters_gives_empty_tables(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, book_id bigint, rating float, title string")
    page = S.search_report(ratings, "^C$")
    assert page.target.first().book_id == 12
    assert page.high_raters.count() == 0 and page.also_liked.count() == 0
