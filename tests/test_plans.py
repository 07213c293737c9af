"""Plan-level checks: jobs stay in JVM expressions, and results do not depend on partitioning."""

import os

import pytest

from shelfwise.operators import prepare as P
from shelfwise.operators import search as S
from shelfwise.operators import stats as T
from shelfwise.plans import discovery, preparation, training
from shelfwise.sources.tables import read_book_ratings, read_rating_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    preparation.coerce_rating_lines, preparation.rejected_rating_lines, preparation.dense_book_ids,
    preparation.prepare_stage_counts, preparation.late_rating_lines, preparation.repeated_rating_lines,
    preparation.uncatalogued_isbns, discovery.book_stats, discovery.popular_leaderboards,
    discovery.search_top_matches, discovery.also_liked_all_books, discovery.batch_search_also_liked,
    discovery.search_query_outcomes, discovery.approx_most_rated_books, training.holdout_split_hash,
    training.relevant_items, training.request_coverage,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    ratings = read_book_ratings(spark, folder)
    lines = read_rating_lines(spark, folder)
    shuffled_ratings = ratings.repartition(7, "title")
    shuffled_lines = lines.repartition(5)
    assert _rows(T.book_stats(ratings)) == _rows(T.book_stats(shuffled_ratings))
    assert _rows(S.also_liked_all_books(ratings)) == _rows(S.also_liked_all_books(shuffled_ratings))
    active = P.active_user_ratings(P.explicit_ratings(P.coerce_rating_lines(lines)))
    active2 = P.active_user_ratings(P.explicit_ratings(P.coerce_rating_lines(shuffled_lines)))
    assert _rows(P.dense_book_ids(active)) == _rows(P.dense_book_ids(active2))


def test_results_do_not_depend_on_session_settings(spark, data_root):
    from tests.compare import diff, duck, duck_rows, spark_rows

    from shelfwise.plans import preparation_sql, streams, streams_sql

    folder = os.path.join(data_root, "odd")
    con = duck(folder)
    cases = [
        ("spark.sql.ansi.enabled", "false", preparation.coerce_rating_lines, preparation_sql.COERCE_RATING_LINES_SQL),
        ("spark.sql.session.timeZone", "America/Los_Angeles", streams.stream_daily_rating_counts,
         streams_sql.STREAM_DAILY_RATING_COUNTS_SQL),
    ]
    for key, value, job, sql in cases:
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            problem = diff(spark_rows(job(spark, folder)), duck_rows(con, sql))
        finally:
            spark.conf.set(key, before)
        assert problem is None, (key, problem)


def test_cube_does_not_hold_the_users_of_all_groupings_at_once(spark, data_root):
    """Rows repeated for every grouping would all be counted in the same task."""
    plan = preparation.rating_cube(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan
