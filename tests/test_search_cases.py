"""Title search, also-liked lists and batch searches on made-up ratings."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import search as S

RATINGS = [  # user, book, rating, title -- made up for the test
    (1, 2, 9.0, 'Say "Hi", Bob'), (1, 3, 8.0, "Dune (Book 1)"), (2, 2, 8.0, 'Say "Hi", Bob'),
    (2, 3, 10.0, "Dune (Book 1)"), (3, 3, 6.0, "Dune (Book 1)"), (4, 5, 9.0, "ÉCOLE du soir"),
    (4, 3, 9.0, "Dune (Book 1)"), (4, 6, 9.0, None),
]


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, book_id bigint, rating float, title string")


def test_search_page(ratings):
    page = S.search_report(ratings, "  dune ")
    assert [tuple(r) for r in page.target.collect()] == [(3, "Dune (Book 1)", 4, 8.25)]
    assert [(r.rank, r.user_id, r.rating) for r in page.high_raters.collect()] == [(1, 2, 10.0), (2, 4, 9.0),
                                                                                     (3, 1, 8.0)]
    liked = [(r.rank, r.book_id, r.rated_by_users, r.avg_rating) for r in page.also_liked.collect()]
    assert liked == [(1, 2, 2, 8.5), (2, 5, 1, 9.0)]


def test_regex_versus_literal(ratings):
    assert S.search_report(ratings, "Dune (Book 1)").target.count() == 0
    assert S.title_match_stats_literal(ratings, "Dune (Book 1)").count() == 1
    assert S.title_match_stats(ratings, "école").select("book_id").collect()[0][0] == 5


def test_blank_and_invalid_queries_fail(spark, ratings):
    with pytest.raises(ValueError):
        S.search_report(ratings, "   ")
    with pytest.raises(ValueError):
        S.search_report(ratings, "(")


def test_no_match_gives_empty_tables(ratings):
    page = S.search_report(ratings, "zzz")
    assert page.target.count() == page.top_matches.count() == page.high_raters.count() == 0
    assert page.also_liked.count() == 0


def test_batch_searches(spark, ratings):
    searches = spark.createDataFrame(
        [(1, "dune"), (2, "("), (3, "  "), (4, None), (5, "zzz"), (6, " DUNE"), (7, "b")],
        "search_id bigint, query string")
    out = {r.search_id: (r.outcome, r.n_groups) for r in S.search_query_outcomes(searches, ratings).collect()}
    assert out == {1: ("matched", 1), 2: ("invalid", 0), 3: ("blank", 0), 4: ("blank", 0), 5: ("no_match", 0),
                   6: ("matched", 1), 7: ("matched", 2)}
    targets = {r.search_id: r.book_id for r in S.batch_search_targets(searches, ratings).collect()}
    assert targets == {1: 3, 6: 3, 7: 3}
    liked = S.batch_search_also_liked(searches, ratings).where(F.col("search_id") == 1).collect()
    assert sorted((r.rank, r.book_id) for r in liked) == [(1, 2), (2, 5)]


def test_salted_co_liking_equals_unsalted(spark):
    # a made-up heavy user (id 1) who liked 60 books, plus a few light users
    rows = [(1, b, 9.0, f"t{b}") for b in range(60)] + [(u, b, 8.0, f"t{b}") for u in range(2, 6) for b in range(5)]
    df = spark.createDataFrame(rows, "user_id bigint, book_id bigint, rating float, title string")
    plain = S.also_liked_all_books(df, k=5, slice_size=10_000).collect()
    salted = S.also_liked_all_books(df, k=5, slice_size=3).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))
    assert len(plain) == 60 * 5


def test_search_volume_by_day_matches_per_search_outcomes(spark, ratings):
    import datetime as dt

    day1, day2 = dt.datetime(2024, 3, 1, 23, 59), dt.datetime(2024, 3, 2, 0, 1)
    rows = [(1, "dune", day1), (2, " dune ", day1), (3, "(", day1), (4, None, day2), (5, "zzz", day2),
            (6, "b", day2)]
    searches = spark.createDataFrame(rows, "search_id bigint, query string, searched_at timestamp")
    got = {(r.day.isoformat(), r.outcome): (r.n_searches, r.n_queries)
           for r in S.search_volume_by_day(searches, ratings).collect()}
    outcome = {r.search_id: r.outcome for r in S.search_query_outcomes(searches, ratings).collect()}
    want = {}
    for sid, q, at in rows:
        key = (at.date().isoformat(), outcome[sid])
        n, qs = want.get(key, (0, set()))
        want[key] = (n + 1, qs | ({q.strip()} if q is not None else set()))
    assert got == {k: (n, len(qs)) for k, (n, qs) in want.items()}


def test_trigram_index_agrees_with_scanning(spark, data_root):
    import os

    from shelfwise.sources.tables import read_book_ratings, read_title_searches

    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        classified = S.classify_searches(read_title_searches(spark, folder))
        patterns = classified.where(F.col("status") == "valid").select("q").distinct()
        titles = read_book_ratings(spark, folder).where(F.col("title").isNotNull()).select("title").distinct()
        fast = S.match_titles(patterns, titles)
        slow = S._match_by_broadcast(patterns, titles, 20_000)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_trigram_index_folds_special_letters(spark):
    # made-up titles with characters that match ASCII letters case-insensitively
    titles = spark.createDataFrame([("İstanbul",), ("Maſſ",), ("5 Kelvin",), ("Harbor",),
                                    ("harbour",), ("HARBOR LIGHTS",)], "title string")
    patterns = spark.createDataFrame([("istanbul",), ("mass",), ("5 kelvin",), ("harbor",), ("bou",)], "q string")
    fast = sorted(map(tuple, S.match_titles(patterns, titles).collect()))
    slow = sorted(map(tuple, S._match_by_broadcast(patterns, titles, 20_000).collect()))
    assert fast == slow
    assert ("harbor", "HARBOR LIGHTS") in fast and ("istanbul", "İstanbul") in fast


def test_search_on_persisted_stats_equals_search_on_rows(spark, data_root):
    import os

    from shelfwise.operators.stats import book_stats
    from shelfwise.sources.tables import read_book_ratings

    ratings = read_book_ratings(spark, os.path.join(data_root, "odd"))
    stats = book_stats(ratings).cache()
    for q in ("harbor", "tide|lantern", "école"):
        a = S.search_report(ratings, q)
        b = S.search_report(ratings, q, stats=stats)
        for x, y in ((a.target, b.target), (a.top_matches, b.top_matches), (a.also_liked, b.also_liked),
                     (a.high_raters, b.high_raters)):
            assert sorted(map(tuple, x.collect()), key=str) == sorted(map(tuple, y.collect()), key=str)


def test_broadcast_rounds_agree_with_one_round(spark, data_root):
    import os

    from shelfwise.sources.tables import read_book_ratings, read_title_searches

    folder = os.path.join(data_root, "sf0.01")
    classified = S.classify_searches(read_title_searches(spark, folder))
    patterns = classified.where(F.col("status") == "valid").select("q").distinct()
    titles = read_book_ratings(spark, folder).where(F.col("title").isNotNull()).select("title").distinct()
    one = S._match_by_broadcast(patterns, titles, 20_000)
    many = S._match_by_broadcast(patterns, titles, 4)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))


def test_title_words(spark):
    rows = [(1, "The Tide's End (Book 1)"), (1, "The Tide's End (Book 1)"), (2, "the THE"), (3, None), (4, "?!")]
    index = S.title_word_index(spark.createDataFrame(rows, "book_id bigint, title string"))
    got = sorted((r.word, r.book_id) for r in index.collect())
    assert got == sorted([(w, 1) for w in ("the", "tide", "s", "end", "book", "1")] + [("the", 2)])
