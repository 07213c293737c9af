"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in few bits are linked, and links are followed to whole groups.

The search never compares all pairs. Equal fingerprints are merged first, so
copies cost one row. Upper nodes of the index are masked bit patterns: two
fingerprints within ``d`` bits agree completely on at least one of ``d + 1``
disjoint blocks, so each fingerprint is filed under one pattern per block.
A pattern shared by more than ``node_size`` fingerprints gets child nodes that
fix one more block of the bits still free, until every node is small. Below a
node the fingerprints are sorted by Gray rank, which puts codes with few
differing bits side by side; runs of neighbours share a masked pattern in
turn, and a pair of runs is dropped as a whole once the differences between
their shared bits exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text import per_text
from shelfwise.session import cut_lineage

SEED = 42
CHUNK = 1 << 16
RUN = 16
NODE_SIZE = 2048


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text: a bit is set if it is set in over half of the shingles' hashes.

    Letters A to Z are lower-cased. A text with fewer words than a shingle is
    one shingle; a text without words, or a null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for w in words[:-1]:
        starts.append(starts[-1] + len(w) + 1)
    ends = [s - 1 for s in starts[shingle_words:]] + [len(joined)]
    hash64, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), CHUNK):
        spans = zip(starts[at:at + CHUNK], ends[at:at + CHUNK])
        hashes = np.array([hash64(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence; ``rank ^ (rank >> 1)`` gives the code back."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _ranks(shingle_words: int):
    def compute(texts):
        codes = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [gray_rank(codes).view(np.int64)]
    return per_text("rank bigint", compute)


def close_pairs(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs ``i < j`` of Gray-sorted ``codes`` that differ in at most ``max_bits`` bits."""
    shared, fixed = [codes], [np.full(len(codes), ~np.uint64(0))]
    while len(shared[-1]) > RUN:
        at = np.arange(0, len(shared[-1]), RUN)
        ones = np.bitwise_and.reduceat(shared[-1] & fixed[-1], at)
        zeros = np.bitwise_and.reduceat(~shared[-1] & fixed[-1], at)
        shared.append(ones)
        fixed.append(ones | zeros)
    i, j = np.triu_indices(len(shared[-1]))
    child = np.arange(RUN)
    for level in range(len(shared) - 1, -1, -1):
        value, mask = shared[level], fixed[level]
        near = np.bitwise_count((value[i] ^ value[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if level:
            i = np.broadcast_to((i[:, None, None] * RUN) + child[:, None], (len(i), RUN, RUN)).ravel()
            j = np.broadcast_to((j[:, None, None] * RUN) + child, (len(j), RUN, RUN)).ravel()
            inside = (i <= j) & (j < len(shared[level - 1]))
            i, j = i[inside], j[inside]
    return i[i < j], j[i < j]


def _stars(codes: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node's fingerprints to the first of their group; ``starts`` are the nodes' first positions."""
    sizes, lefts, rights = np.diff(np.append(starts, len(codes))), [], []
    small = np.repeat(np.where(sizes <= RUN, sizes, 0), sizes)
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    for step in range(1, RUN):
        i = np.flatnonzero(place + step < small)
        i = i[np.bitwise_count(codes[i] ^ codes[i + step]) <= max_bits]
        lefts.append(i)
        rights.append(i + step)
    for at, size in zip(starts[sizes > RUN], sizes[sizes > RUN]):
        i, j = close_pairs(codes[at:at + size], max_bits)
        lefts.append(i + at)
        rights.append(j + at)
    i, j = np.concatenate(lefts), np.concatenate(rights)
    root = np.arange(len(codes))
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if np.array_equal(low, root):
            break
        root = low
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def _search_nodes(max_bits: int):
    """Scan index nodes that arrive sorted by (mask, pattern, rank) and emit star-shaped links."""
    names = ("mask", "pattern", "rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)

        def links(rows):
            changed = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
            rank = rows[2].view(np.uint64)
            i, j = _stars(rank ^ (rank >> np.uint64(1)), starts, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][i]), pa.array(rows[2][j])], ["a", "b"])

        for batch in batches:
            rows = np.hstack([rest, np.stack([batch.column(n).to_numpy() for n in names])])
            last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield links(np.ascontiguousarray(rows[:, :cut]))
            rest = rows[:, cut:]
        if rest.shape[1]:
            yield links(np.ascontiguousarray(rest))
    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _children(mask: int, blocks: int) -> list[int]:
    """``mask`` extended by each of ``blocks`` disjoint blocks of the bits it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in part.tolist()) for part in np.array_split(free, min(blocks, len(free)))]


def link_fingerprints(ranks: DataFrame, max_bits: int = 3, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, given and returned as Gray ranks (one bigint column).

    Following the links joins exactly the fingerprints that chains of pairs
    within ``max_bits`` bits join; not every such pair is listed.
    """
    rank = F.col(ranks.columns[0])
    codes = ranks.select(rank.alias("rank"))
    code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    masks, found = [0], []
    nodes = codes.select("rank", F.lit(0).cast("bigint").alias("mask"))
    while True:
        below = {m: _children(m, max_bits + 1) for m in masks}
        masks = sorted({c for cs in below.values() for c in cs})
        child = F.coalesce(*[F.when(F.col("mask") == _signed(m), F.array(*[F.lit(_signed(c)) for c in cs]))
                             for m, cs in below.items()])
        nodes = nodes.select("rank", F.explode(child.cast("array<bigint>")).alias("mask"))
        nodes = nodes.withColumn("pattern", code.bitwiseAND(F.col("mask")))
        large = cut_lineage(nodes.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n"))
                            .where(F.col("n") > node_size).select("mask", "pattern"))
        if large.isEmpty():
            found.append(nodes)
            break
        found.append(nodes.join(large, ["mask", "pattern"], "left_anti").select(*nodes.columns))
        nodes = nodes.join(large, ["mask", "pattern"], "left_semi").select("rank", "mask")
    leaves = found[0]
    for more in found[1:]:
        leaves = leaves.union(more)
    ordered = leaves.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
    return ordered.select("mask", "pattern", "rank").mapInArrow(_search_nodes(max_bits), "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each document's id and rank, and per rank the smallest id and the group's root."""
    marked = cut_lineage(docs.select(docs["doc_id"], _ranks(shingle_words)(docs["text"])["rank"].alias("rank")))
    codes = cut_lineage(marked.groupBy("rank").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(codes.select("rank"), max_bits))
    roots = roots.select(F.col("node").alias("rank"), "root")
    return marked, codes.join(roots, "rank", "left").withColumn("root", F.coalesce("root", "rank"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``fingerprint`` is 16 lower-case hexadecimal digits, ``component_id`` the
    smallest doc_id of the group, its own included. Null and wordless texts
    share fingerprint zero and are linked like any other. Null ids are ignored
    when the smallest is taken, so a group without any id has a null
    component. Repeated rows each give a row.
    """
    marked, codes = _grouped(docs, shingle_words, max_bits)
    ids = cut_lineage(codes.groupBy("root").agg(F.min("first_id").alias("component_id")))
    labels = cut_lineage(codes.join(ids, "root").select("rank", "component_id"))
    code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    return marked.join(labels, "rank").select(
        "doc_id", F.lower(F.lpad(F.hex(code), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One whole row of ``docs`` per near-duplicate group: that with the smallest doc_id.

    All columns are kept. A row without an id stays only if its group has no
    id at all; of equal candidates one stays. Copies are merged before the
    shuffle, so no task receives a whole group of texts.
    """
    _, codes = _grouped(docs, shingle_words, max_bits)
    order = F.struct(F.col("first_id").isNull(), "first_id", "rank")
    kept = cut_lineage(codes.groupBy("root").agg(F.min_by("rank", order).alias("rank"))).select("rank")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       _ranks(shingle_words)(docs["text"])["rank"].alias("rank"))
    first = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"))
    return rows.groupBy("rank").agg(F.min_by("doc", first).alias("doc")).join(kept, "rank", "left_semi").select("doc.*")
