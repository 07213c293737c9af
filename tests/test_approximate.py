"""Approximate rater counts stay within their stated error on every group."""

import os

import pytest

from shelfwise.operators import stats as T
from shelfwise.sources.tables import read_book_ratings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_bounds(spark, data_root, scale):
    ratings = read_book_ratings(spark, os.path.join(data_root, scale))
    exact = {(r.book_id, r.title): r.rated_by_users for r in T.book_stats(ratings).collect()}
    approx = {(r.book_id, r.title): r.approx_raters for r in T.approx_book_stats(ratings).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.15 * n), key

    top = T.approx_most_rated_books(ratings, 10).collect()
    kth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    listed = {(r.book_id, r.title) for r in top}
    assert len(top) == min(10, len(exact))
    assert all(exact[key] >= 0.7 * kth for key in listed)
    assert all(key in listed for key, n in exact.items() if n > 1.4 * kth)
