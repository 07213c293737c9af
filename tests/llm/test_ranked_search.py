"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

from shelfwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, score int, terms string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(docs, items, k):
    held = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    total, df = sum(c.total() for c in held.values()), Counter(t for c in held.values() for t in c)
    n = len(held)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 75 + 25 * counts.total() * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text) if counts[t]), doc))
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(found)


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "É", "o9", "İ", "U")]
    docs = [(i, " ".join(rng.choices(words[i % 7 * 5:], k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "ba-Ba_BA " * 200_000), (-5, docs[3][1])]
    items = [(i, ", ".join(rng.choices(words, k=12))) for i in range(20)]
    items += [(50, docs[3][1]), (51, None), (52, "?"), (53, "unseen"), (54, "ba ba ba")]
    table = spark.createDataFrame([(*d, 1, "") for d in docs], DOCS).repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    assert sorted(map(tuple, ranked_search.search_documents(table, queries, 7).collect())) == best(docs, items, 7)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "ba")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_bounds_spare_leaves_of_other_vocabulary():
    """A tree over two groups without common terms is searched in one of them only."""
    import numpy as np

    n = 1024
    places = np.array([[i % 2 * 50 + i % 49, i % 2 * 50 + 49] for i in range(n)]).ravel()
    tree = ranked_search.Ball(ranked_search.Vectors(np.arange(n), np.arange(0, 2 * n, 2), places, np.full(2 * n, 1000)), 100)
    item = ranked_search.Item(1, np.array([3, 49]), np.array([5, 1]), [])
    visited = []
    bound = ranked_search.Item.bound
    ranked_search.Item.bound = lambda self, ball: visited.append(ball) or bound(self, ball)
    try:
        item.search(tree, 5, 100)
    finally:
        ranked_search.Item.bound = bound
    assert len(visited) < n / ranked_search.LEAF
    assert sorted(-d for _, d in item.best) == [i for i in range(n) if i % 2 == 0 and i % 49 == 3][:5]
