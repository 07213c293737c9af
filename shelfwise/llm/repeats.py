"""Remove passages that a corpus repeats: shared anchors, extended both ways.

A passage counts as repeated when a run of ``window`` words starts in more
than one place. Winnowing picks anchors: of the short word sequences in every
such run, the one with the smallest hash, the first of equals. Equal runs have
equal anchors at the same place, so only places that share an anchor can match.

Places are joined on their anchors. Each is then extended to its span: all runs
that have this anchor, from the first word of the first to the last word of the
last. Where spans agree as a whole, all their runs are repeated. That settles
copies and the inside of long passages. Spans that share an anchor but differ
somewhere, as at the ends of a passage or around a changed word, are compared
run by run, each different span once. Adjoining repeated runs make up the maximal
repeats, which are cut out.

Places are never paired with each other. They are grouped by their anchor, span
or run, and what goes back to them is one row per group. Spans and runs are
compared by two 64-bit hashes, their own and that of their anchor. What later
steps read again is stored in a column format, in which the many rows of a text
or span take little room.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, new_work_dir

WINDOW = 35
ANCHOR_WORDS = 10
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
KNOWN_WORDS = 1 << 18
ROWS_AT_ONCE = 1 << 18
TEXT = ["text_hash", "text_bytes"]


class WordHashes(dict):
    """64-bit hashes of words, each computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from the words' hashes."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, n))])
    hashes = (sums[length:] - sums[:-length]) * _powers(INVERSE, n - length + 1)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def anchored_spans(words: np.ndarray, window: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's windows: each one's hash, and the first and last window that has it."""
    hashes, width = run_hashes(words, anchor_words), window - anchor_words + 1
    if len(hashes) < width:
        return hashes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The place of the lowest hash among ``have`` neighbours, doubled until it covers a window.
    lowest, have = np.arange(len(hashes)), 1
    while have < width:
        step = min(have, width - have)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(hashes[right] < hashes[left], right, left)
        have += step
    firsts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    return hashes[lowest[firsts]], firsts, np.append(firsts[1:], len(lowest)) - 1


def _digests(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from each of ``firsts`` up to each of ``ends``."""
    raw = memoryview(words.tobytes())
    found = (xxhash.xxh3_64_intdigest(raw[8 * a:8 * b]) for a, b in zip(firsts.tolist(), ends.tolist()))
    return np.fromiter(found, np.uint64, len(firsts)).view(np.int64)


def _in_batches(tables: Iterator[list], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of at least ``ROWS_AT_ONCE`` rows from lists of equally long columns."""
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)

    for columns in tables:
        waiting.append(columns)
        size += len(columns[0])
        if size >= ROWS_AT_ONCE:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias(TEXT[0]), F.octet_length(text).cast("bigint").alias(TEXT[1])]


def _stored(rows: DataFrame) -> DataFrame:
    folder = f"{new_work_dir(rows.sparkSession, 'repeats')}/rows"
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _places(docs: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """A row for every anchor of every text: its span's hash, first and last window, and the copies of the text."""
    names = ["anchor", "span", *TEXT, "first", "last", "copies"]

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        known = WordHashes()
        for batch in batches:
            for (text, *key), copies in Counter(zip(*(c.to_pylist() for c in batch.columns))).items():
                words = known.of(text)
                anchors, firsts, lasts = anchored_spans(words, window, anchor_words)
                if len(anchors):
                    spans = _digests(words, firsts, lasts + window)
                    fixed = [np.full(len(anchors), value) for value in (*key, copies)]
                    yield [anchors.view(np.int64), spans, *fixed[:2], firsts, lasts, fixed[2]]

    texts = docs.where(docs["text"].isNotNull()).select(docs["text"].cast("binary"), *_text_key(docs["text"]))
    return texts.mapInArrow(lambda batches: _in_batches(tables(batches), names), ", ".join(f"{n} bigint" for n in names))


def _runs(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """``anchor, run, span, settled, first`` and the text's key for every window in ``spans``."""
    names = ["anchor", "run", "span", "settled", "first", *TEXT]

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        known, previous = WordHashes(), None
        for batch in batches:
            for text, spans, *key in zip(*(c.to_pylist() for c in batch.columns)):
                if key == previous:
                    continue
                words, previous = known.of(text), key
                for span in spans:
                    at = np.arange(span["first"], span["last"] + 1)
                    anchor, *fixed = [np.full(len(at), v) for v in (span["anchor"], span["span"], int(span["settled"]), *key)]
                    yield [anchor, _digests(words, at, at + window), *fixed[:2], at, *fixed[2:]]

    of_text = cut_lineage(spans.groupBy(*TEXT).agg(F.collect_set(F.struct("anchor", "span", "settled", "first", "last")).alias("spans")))
    texts = docs.select(docs["text"].cast("binary").alias("text"), *_text_key(docs["text"])).join(of_text, TEXT)
    return texts.select("text", "spans", *TEXT).mapInArrow(
        lambda batches: _in_batches(tables(batches), names), ", ".join(f"{n} bigint" for n in names))


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``text_hash, text_bytes, firsts, lasts``: for each text, the first words of windows that occur more than once.

    ``firsts`` and ``lasts`` bound runs of such first words. The text's key is
    its hash and its size; texts without a repeat are left out.
    """
    places = _stored(_places(docs, window, anchor_words))
    shared = places.groupBy("anchor").agg(
        F.sum("copies").alias("n"), (F.min("span") != F.max("span")).alias("differ")).where("n > 1").drop("n")
    joined = _stored(places.join(cut_lineage(shared), "anchor"))
    alike, differing = joined.where(~F.col("differ")), joined.where("differ")
    # Of the texts that hold a span, the one with the smallest hash has it compared run by run.
    spans = differing.groupBy("anchor", "span").agg(
        (F.sum("copies") > 1).alias("settled"), F.min("text_hash").alias("teller"))
    differing = _stored(differing.join(cut_lineage(spans), ["anchor", "span"]))
    runs = _stored(_runs(docs, differing.where(F.col("text_hash") == F.col("teller")), window))
    repeated = runs.groupBy("anchor", "run").agg((F.min("span") != F.max("span")).alias("repeated")).where("repeated")
    single = runs.where("settled = 0").join(cut_lineage(repeated), ["anchor", "run"])
    found = alike.select(*TEXT, "first", "last").union(
        differing.where("settled").select(*TEXT, "first", "last")).union(single.select(*TEXT, "first", F.col("first")))
    ranges = found.groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("r"))
    return ranges.select(*TEXT, F.col("r.first").alias("firsts"), F.col("r.last").alias("lasts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``doc, n_words, n_removed, kept`` for every row of ``docs`` (column ``text``).

    ``doc`` is the whole input row as a struct. Every word inside a run of
    ``window`` words that also starts anywhere else, in this document or
    another, is removed; all runs are judged on the input. ``kept`` has the
    remaining words with single spaces between them. Repeated rows are
    repeats of each other. A null text has no words, and an empty table gives
    no rows.
    """
    ranges = cut_lineage(repeated_ranges(docs, window, anchor_words))

    def cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        columns = [[], [], []]
        for text, first, last in zip(texts.to_pylist(), firsts, lasts):
            words = (text or b"").split()
            kept = words
            if first.is_valid and words:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first.values.to_numpy(), 1)
                np.add.at(edges, last.values.to_numpy() + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            for column, value in zip(columns, (len(words), len(words) - len(kept), b" ".join(kept))):
                column.append(value)
        n_words, n_removed, kept = columns
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "kept"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                       *_text_key(docs["text"]))
    result = F.arrow_udf(cut, "n_words bigint, n_removed bigint, kept string").asNondeterministic()
    rows = rows.join(ranges, TEXT, "left")
    return rows.select("doc", result(F.col("doc.text").cast("binary"), "firsts", "lasts").alias("r")).select("doc", "r.*")
