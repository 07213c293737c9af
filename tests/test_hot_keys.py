"""A key with most of the rows is split over several tasks in the joins that meet one."""

import pytest

from shelfwise.operators import prepare as P
from shelfwise.operators import recommendations as R
from shelfwise.operators import search as S

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def ratings(spark):
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    hot = spark.range(60_000).selectExpr("id AS seq", "IF(id % 10 < 9, 7, id) AS user_id", "IF(id % 10 < 9, 5, id) AS book_id",
                                         "CAST(9 AS FLOAT) AS rating", "CONCAT('t', id % 50) AS title", "CAST(id AS DOUBLE) AS score")
    yield hot.repartition(12)
    for name in SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize("join", [
    lambda r: P.active_user_ratings(r.selectExpr("seq", "user_id", "title AS isbn", "rating"), 1),
    lambda r: R.attach_titles(r.drop("title"), r),
    lambda r: R.attach_rater_counts(r, r),
    lambda r: R.lookup_user_recs(r, r)])
def test_hot_key_is_split(ratings, join):
    result = join(ratings)
    result.write.format("noop").mode("overwrite").save()
    rows = result.collect()
    assert len(rows) == 60_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, columns", [
    (S.search_query_outcomes, 3), (S.batch_search_targets, 5), (S.batch_search_top_matches, 6)])
def test_popular_search_is_split(ratings, spark, job, columns):
    """Made-up log in which nine of ten searches are for one text."""
    searches = spark.range(60_000).selectExpr("id AS search_id", "IF(id % 10 < 9, 't49', CONCAT('t', id % 50, '9')) AS query").repartition(12)
    result = job(searches, ratings)
    assert len(result.columns) == columns and len(result.collect()) >= 54_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
