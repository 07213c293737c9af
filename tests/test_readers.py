"""Similar readers, reading orders and raters of a period against plain versions over made-up ratings."""

import datetime as dt
import itertools
import random

import pytest

from shelfwise.operators import rating_reports


def lines(rng, users, isbns, n):
    start = dt.datetime(2024, 1, 1)
    made = [(i, rng.randrange(users), f"b{min(rng.randrange(isbns), rng.randrange(isbns))}", 7.0,
             rng.choice([None, *[start + dt.timedelta(hours=rng.randrange(9000))] * 9])) for i in range(n)]
    return made + [(n + i, *r[1:]) for i, r in enumerate(made[:30])]


LINES = "seq bigint, user_id bigint, isbn string, rating double, rated_at timestamp"


def test_raters_of_any_period_come_from_daily_summaries(spark):
    rng = random.Random(6)
    made = lines(rng, 3000, 50, 12_000)
    summaries = rating_reports.daily_raters(spark.createDataFrame(made, LINES)).persist()
    start = dt.date(2023, 12, 20)
    periods = {(start + dt.timedelta(a), start + dt.timedelta(a + rng.choice([0, 1, 20, 31, 45, 200])))
               for a in [*rng.sample(range(380), 60), 12, 43]}
    table = spark.createDataFrame(sorted(periods), "first_day date, last_day date")
    found = {(r.first_day, r.last_day): r.approx_raters for r in rating_reports.raters_between(summaries, table).collect()}
    for a, b in periods:
        exact = len({user for _, user, _, _, at in made if at and a <= at.date() <= b})
        assert abs(found.pop((a, b), 0) - exact) <= max(2, 0.05 * exact)
    assert not found
