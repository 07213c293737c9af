"""Preparation on small hand-built tables (made-up rows) covering the parsing and filter rules."""

import pytest

from shelfwise.operators import prepare as P
from shelfwise.operators import quality as Q

LINES = [  # seq, user_id, isbn, rating -- made up for the test
    (1, "1", "0004", "7"), (2, "1", "0002", "9"), (3, "1", "0001", "8"), (4, "2", "0001", "10"),
    (5, "2", "0002", "8"), (6, "2", "0004", "5"), (7, "2", "000X", "0"), (8, "3", "0001", "6"),
    (9, "3", "0005", "9"), (10, "4", "000X", "9"), (11, "1", "000X", "4"), (12, None, "0001", "9"),
    (13, "4", "0001", "x"),
]
CATALOG = [("0001", "Dune (Book 1)"), ("0002", 'Say "Hi", Bob'), ("000X", "Emma"), ("0004", None),
           ("0005", "Rare")]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "seq bigint, user_id string, isbn string, rating string")


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(CATALOG, "isbn string, title string")


def test_prepare_small_case(lines, catalog):
    out = P.prepare_ratings(catalog, lines, min_user=2, min_book=2)
    got = sorted((r.user_id, r.book_id, r.rating) for r in out.collect())
    # id 1 goes to untitled 0004 and leaves a gap; user 3 stays with one line
    assert got == [(1, 2, 9.0), (1, 3, 8.0), (2, 2, 8.0), (2, 3, 10.0), (3, 3, 6.0)]


def test_prepare_fails_when_nothing_survives(lines, catalog):
    with pytest.raises(ValueError):
        P.prepare_ratings(catalog, lines)


def test_missing_rating_column_is_named(spark):
    df = spark.createDataFrame([(1, "1", "a")], "seq bigint, user_id string, isbn string")
    with pytest.raises(ValueError, match="rating"):
        P.coerce_rating_lines(df)


def test_parsing_rules(spark):
    rows = [  # made-up typed text
        (1, "7.0", "a", " 9"), (2, "abc", "a", "8"), (3, " 12 ", "a", "NaN"), (4, "1e3", "a", "7.5"),
        (5, "12a", "a", "8"), (6, "5", None, "8"), (7, "5", "b", ""), (8, "5", "b", "-1"), (9, "-", "b", "11"),
        (10, "5", "b", "1d"), (11, "5", "b", "Infinity"), (12, "7.5", "b", "3"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, isbn string, rating string")
    ok = {r.seq: (r.user_id, r.rating) for r in P.coerce_rating_lines(df).collect()}
    assert ok == {1: (7, 9.0), 4: (1000, 7.5), 8: (5, -1.0)}
    bad = {r.seq: r.reason for r in P.rejected_rating_lines(df).collect()}
    assert bad == {2: "user", 3: "rating", 5: "user", 6: "isbn", 7: "rating", 9: "user", 10: "rating",
                   11: "rating", 12: "user"}


def test_one_catalog_title_per_isbn(spark):
    cat = spark.createDataFrame([("1", "B"), ("1", "A"), ("1", None), ("2", "NA"), (None, "x")],
                                "isbn string, title string")
    assert sorted(map(tuple, P.clean_catalog(cat).collect())) == [("1", "A"), ("2", "NA")]
    conflicts = Q.catalog_isbn_conflicts(cat).collect()
    assert [(r.isbn, r.n_rows, r.titles) for r in conflicts] == [("1", 3, ["A", "B"])]


def test_repeated_lines_treat_nulls_as_equal(spark):
    rows = [(1, "1", "a", "5", None), (2, "1", "a", "5", None), (3, "1", "a", "6", None), (4, "1", "a", "5", None)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, isbn string, rating string, rated_at timestamp")
    assert sorted(map(tuple, Q.repeated_rating_lines(df).collect())) == [(2, 1), (4, 1)]


def test_dense_ids_ignore_partitioning(lines):
    active = P.active_user_ratings(P.explicit_ratings(P.coerce_rating_lines(lines)), 2)
    a = sorted(map(tuple, P.dense_book_ids(active, 2).collect()))
    b = sorted(map(tuple, P.dense_book_ids(active.repartition(5), 2).collect()))
    # ISBNs with two active lines, numbered by first appearance: 0004 (seq 1), 0002 (seq 2), 0001 (seq 3)
    assert a == b == [("0001", 3, 3), ("0002", 2, 2), ("0004", 1, 1)]


def test_stage_counts_never_rise(lines, catalog):
    rows = {r.stage: r.n_rows for r in P.prepare_stage_counts(catalog, lines, 2, 2).collect()}
    order = ["lines", "parsed", "explicit", "active_users", "supported", "titled"]
    counts = [rows[s] for s in order]
    assert counts == sorted(counts, reverse=True)
    assert rows["titled"] == 5 and rows["lines"] == 13
