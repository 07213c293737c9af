"""Answering the whole search log at once agrees with answering each search alone."""

import os

from pyspark.sql import functions as F

from shelfwise.operators import search as S
from shelfwise.sources.tables import read_book_ratings, read_title_searches


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batch_equals_single_searches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ratings = read_book_ratings(spark, folder).cache()
    searches = read_title_searches(spark, folder)
    classified = {r.search_id: (r.q, r.status) for r in S.classify_searches(searches).collect()}
    targets = {r.search_id: tuple(r)[1:] for r in S.batch_search_targets(searches, ratings).collect()}
    tops = S.batch_search_top_matches(searches, ratings)
    liked = S.batch_search_also_liked(searches, ratings)
    outcomes = {r.search_id: (r.outcome, r.n_groups) for r in S.search_query_outcomes(searches, ratings).collect()}
    for sid, (q, status) in classified.items():
        if status != "valid":
            assert outcomes[sid] == (status, 0)
            assert sid not in targets
            continue
        page = S.search_report(ratings, q)
        single_target = page.target.collect()
        n_groups = S.title_match_stats(ratings, q).count()
        assert outcomes[sid] == ("matched" if n_groups else "no_match", n_groups)
        assert [tuple(r) for r in single_target] == ([targets[sid]] if sid in targets else [])
        batch_top = tops.where(F.col("search_id") == sid).drop("search_id")
        assert _rows(batch_top) == _rows(page.top_matches)
        batch_liked = liked.where(F.col("search_id") == sid).drop("search_id")
        assert _rows(batch_liked) == _rows(page.also_liked)
