"""The best documents for each item of a query set, by exact scores.

A score adds up, over an item's terms, how rare the term is times how often the
document holds it, damped for long documents; all in 64-bit integers. That is
an inner product of two sparse vectors (rarity on the item's side), so the
search runs over ball trees: a node knows the centre of its documents' vectors
and the distance of the farthest one. No document below a node can score above

    item . centre + length of item * radius

where the item's length leaves out terms that no document below the node has:
those are 0 in the centre, too. Nodes are visited best-first, and the search for an item ends when no node left
can beat the documents found so far. Bounds are floating-point numbers rounded
up; the scores at the leaves are integers, so the result is exact.

Each task grows trees over a few thousand of its documents at a time and hands
its best documents for every item to a final ranking. Items are handled in
blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import top_k_per_group
from shelfwise.session import new_work_dir

# Bytes of item text that are searched together. A longer item is a block of its own size.
BLOCK_BYTES = 1 << 20
LEAF = 32
# Numbers in all centres of one tree.
TREE_CELLS = 1 << 23
TREE_DOCUMENTS = 1 << 13

# Letters A to Z become small; ASCII characters that are neither letters nor digits separate terms.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

VECTOR = "doc_id bigint, n bigint, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order; a null text has none."""
    return (text or "").encode().translate(_FOLD).split()


def document_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: its length and the vocabulary's terms in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if found := terms_of(text.as_py()):
                    held = Counter(map(vocabulary.get, found))
                    held.pop(None, None)
                    rows.append((doc_id, len(found), list(held), list(held.values())))
            if rows:
                types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").where("text IS NOT NULL").mapInArrow(count, VECTOR)


@dataclass
class Vectors:
    """Sparse rows: row ``i`` has ``values[starts[i]:starts[i + 1]]`` at the places ``terms[...]``; none is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def dot(self, other: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * other[self.terms], self.starts)

    def pick(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts, append=len(self.terms))[rows]
        starts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Vectors(self.ids[rows], starts, self.terms[places], self.values[places])


class Ball:
    """A node of the tree: a centre, a radius, and either two smaller balls or the vectors themselves."""

    def __init__(self, vectors: Vectors, width: int):
        n = len(vectors.ids)
        self.vectors, self.halves = vectors, ()
        self.centre = np.bincount(vectors.terms, vectors.values, width) / n
        squares = np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts)
        total = squares + self.centre @ self.centre
        distances = total - 2 * vectors.dot(self.centre)
        # The subtraction may lose digits; the margin is far above that loss.
        self.radius = math.sqrt(max(0.0, (distances + 1e-10 * total).max()))
        if n > LEAF:
            # Halves lie towards the document farthest from the centre and away from it.
            far = vectors.pick(np.array([distances.argmax()]))
            axis = -self.centre
            axis[far.terms] += far.values
            order = np.argsort(vectors.dot(axis), kind="stable")
            self.vectors = None
            self.halves = tuple(Ball(vectors.pick(np.sort(half)), width) for half in (order[:n // 2], order[n // 2:]))


@dataclass
class Item:
    """A query with its best documents so far, a heap of (score, -doc_id)."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray
    best: list[tuple[int, int]]

    def bound(self, ball: Ball) -> float:
        """No vector in the ball has a larger inner product with the item."""
        centre = ball.centre[self.terms]
        held = self.weights * (centre > 0.0)
        exact = centre @ self.weights + math.sqrt(held @ held) * ball.radius
        return exact * (1 + 1e-9) + 1

    def search(self, tree: Ball, k: int, width: int) -> None:
        """Take the tree's documents among the item's ``k`` best, equal scores by smaller id."""
        query = np.zeros(width, np.int64)
        query[self.terms] = self.weights
        waiting = [(-self.bound(tree), 0, tree)]
        tie = 0
        while waiting and (len(self.best) < k or -waiting[0][0] >= self.best[0][0]):
            ball = heapq.heappop(waiting)[2]
            for half in ball.halves:
                tie += 1
                heapq.heappush(waiting, (-self.bound(half), tie, half))
            if ball.vectors:
                scores = ball.vectors.dot(query)
                least = self.best[0][0] if len(self.best) == k else 1
                for row in np.flatnonzero(scores >= max(1, least)):
                    heapq.heappush(self.best, (int(scores[row]), -int(ball.vectors.ids[row])))
                    if len(self.best) > k:
                        heapq.heappop(self.best)


def _best_of_block(docs: DataFrame, items: dict[int | None, Counter], k: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for the items, given by their terms."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    width = len(vocabulary)
    stored = f"{new_work_dir(spark, 'document-terms')}/vectors"
    document_vectors(docs, vocabulary).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    # At most one row for each term of the block.
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect()
    weights = np.zeros(width, np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    queries = []
    for item_id, terms in items.items():
        places = np.array([vocabulary[t] for t in terms], np.int64)
        queries.append((item_id, places, weights[places] * np.array(list(terms.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Item(*query, []) for query in queries]
        at_once = max(LEAF, min(TREE_DOCUMENTS, TREE_CELLS * LEAF // (2 * width)))
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                ids, n, terms, counts = batch.slice(first, at_once).columns
                sizes = terms.value_lengths().to_numpy()
                used = sizes > 0
                if not used.any():
                    continue
                m = np.repeat(75 + 25 * n.to_numpy() * n_docs // n_terms, sizes)
                places, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                values = 10**9 * tf // (1000 * tf + 12 * m)
                starts = (np.cumsum(sizes) - sizes)[used]
                tree = Ball(Vectors(ids.to_numpy()[used], starts, places, values), width)
                for item in found:
                    item.search(tree, k, width)
        rows = [(item.item_id, -doc_id, score) for item in found for score, doc_id in item.best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item, equal scores by smaller id.

    ``docs`` has ``doc_id`` (unique) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Only documents with a score above 0
    are listed. Rows of ``items`` with the same id are one item with the terms
    of all their different texts. Null and empty texts have no terms: such
    documents count nowhere, such items find nothing. Empty tables give an
    empty result.
    """
    spark = docs.sparkSession
    texts = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        words: dict[int | None, Counter] = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            words.setdefault(item_id, Counter()).update(terms_of(text))
        words = {item_id: terms for item_id, terms in words.items() if terms}
        if words:
            found = found.unionByName(_best_of_block(docs, words, k))
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")
