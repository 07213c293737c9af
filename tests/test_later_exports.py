"""Later exports keep book ids; models by interest and by year keep their promises."""

import os
from collections import Counter

import pytest

from shelfwise.operators import prepare as P
from shelfwise.plans import preparation
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_rating_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_books_keep_their_ids_and_new_ones_follow(spark, folder):
    ids = new_work_dir(spark, "ids")
    lines = read_rating_lines(spark, folder)
    preparation.store_book_ids(lines.where("rated_at < '2025-01-01'"), ids)
    before = dict(map(tuple, spark.read.parquet(ids).collect()))
    later = sorted(map(tuple, preparation.prepare_later_export(spark, folder, ids).collect()), key=str)
    after = dict(map(tuple, spark.read.parquet(ids).collect()))
    assert before.items() < after.items() and sorted(after.values()) == list(range(1, len(after) + 1))

    active = P.active_lines(lines)
    surviving = {r.isbn: r.first_seq for r in P.dense_book_ids(active).collect()}
    added = sorted(set(after) - set(before), key=after.get)
    assert set(added) == set(surviving) - set(before) and added == sorted(added, key=surviving.get)
    plain = preparation.prepare_book_ratings(spark, folder)
    assert Counter((u, r, t) for u, _, r, t in later) == Counter((r.user_id, r.rating, r.title) for r in plain.collect())
    assert sorted(map(tuple, preparation.prepare_later_export(spark, folder, ids).collect()), key=str) == later
    assert spark.read.parquet(ids).count() == len(after)
    assert sorted(map(tuple, preparation.prepare_later_export(spark, folder).collect()), key=str) == later


def test_first_run_without_survivors_numbers_from_one(spark, folder):
    late = preparation.prepare_later_export(spark, folder, first_run_before="1999-01-01T00:00:00Z")
    plain = preparation.prepare_book_ratings(spark, folder)
    assert sorted(map(tuple, late.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    with pytest.raises(ValueError, match="support filters"):
        preparation.prepare_later_export(spark, folder, min_user=10**9)
