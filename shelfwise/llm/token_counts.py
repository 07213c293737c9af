"""Exact token counts without tokenising every document.

A byte-pair tokenizer first splits a text into pre-tokens and then works on
each alone, so a document's count is the sum over its pre-tokens. The corpus'
distinct pre-tokens are collected and counted by the tokenizer once each.
Every document's pre-token frequencies are then joined with that table and
summed; the ids themselves are never kept.

The most frequent pre-tokens, a table of bounded size that covers most of any
text, reach the tasks as a broadcast and are summed on the spot. Only the rare
rest is joined by shuffle, where no key can be hot.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.session import cut_lineage

# The split pattern in the tokenizer's own file.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPECIAL = regex.compile(r"<\|(?:startoftext|endoftext)\|>")
PLAIN = regex.compile("[\x00-ɏ]*")
COMMON = 1 << 17
KNOWN_WORDS = 1 << 19


def pre_tokens(word: bytes) -> list[str]:
    """The pre-tokens of a word, a run of characters other than ASCII white space.

    No pre-token or normalisation reaches across white space. Letters beyond
    Latin can change in normalisation, and special tokens are matched before
    it; words with either count as one pre-token and are left to the tokenizer.
    """
    text = word.decode()
    if PLAIN.fullmatch(text) and not SPECIAL.search(text):
        return PRE_TOKEN.findall(text.lower())
    return [text]


def _count_pieces(pieces: DataFrame, tokenizer_file: bytes) -> DataFrame:
    """Add ``n_tokens`` to rows of ``piece, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e.ids) for e in encoded], pa.int64())],
                                             ["piece", "n", "n_tokens"])
    return pieces.mapInArrow(count, "piece string, n bigint, n_tokens bigint")


def _distinct_pieces(texts: DataFrame) -> DataFrame:
    """``piece, n``: every pre-token of the corpus and how often it occurs."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column(0).to_pylist():
                words.update((text or b"").split())
            pieces: Counter = Counter()
            for word, n in words.items():
                for piece in pre_tokens(word):
                    pieces[piece] += n
            yield pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.string()), pa.array(pieces.values(), pa.int64())],
                                             ["piece", "n"])
    return texts.mapInArrow(gather, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def _common_from(pieces: DataFrame, most: int) -> int:
    """The lowest frequency that at most ``most`` pre-tokens reach."""
    floor, listed = None, 0
    for n, kinds in sorted(map(tuple, pieces.groupBy("n").count().collect()), reverse=True):
        listed += kinds
        if listed > most:
            break
        floor = n
    return floor if floor is not None else 1 << 62


def token_counts(docs: DataFrame, tokenizer_file: bytes, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``tokenizer_file`` is the content of a lower-casing byte-pair tokenizer's
    file. No begin, end or padding tokens are counted, and nothing is cut off.
    A null text counts as empty. Repeated rows each give a row.
    """
    texts = docs.select(docs["text"].cast("binary").alias("text"))
    pieces = cut_lineage(_count_pieces(_distinct_pieces(texts), tokenizer_file))
    floor = _common_from(pieces, common)
    table = pieces.where(F.col("n") >= floor).select("piece", "n_tokens").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in table.columns))))

    def add_up(texts: pa.Array) -> pa.Array:
        sums, rests = [], []
        if len(known) > KNOWN_WORDS:
            known.clear()
            rare.clear()
        for text in texts.to_pylist():
            words = (text or b"").split()
            sums.append(sum(map(known.__getitem__, words)))
            rests.append([piece for w in words if w in rare for piece in rare[w]])
        return pa.StructArray.from_arrays([pa.array(sums, pa.int64()), pa.array(rests, pa.list_(pa.string()))], ["n", "rest"])

    class Known(dict):
        """A word's tokens in common pre-tokens; its other pre-tokens go to ``rare``."""

        def __missing__(self, word: bytes) -> int:
            counts = [(p, shared.value.get(p)) for p in pre_tokens(word)]
            others = [p for p, n in counts if n is None]
            if others:
                rare[word] = others
            self[word] = total = sum(n for _, n in counts if n is not None)
            return total

    known, rare = Known(), {}
    summed = F.arrow_udf(add_up, "n bigint, rest array<string>").asNondeterministic()
    rows = docs.select(docs["doc_id"], F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("bigint").alias("n_bytes"),
                       summed(docs["text"].cast("binary")).alias("s"), F.monotonically_increasing_id().alias("row"))
    rows = cut_lineage(rows.select("doc_id", "n_bytes", "row", "s.*"))
    rest = rows.select("row", F.explode("rest").alias("piece")).join(pieces.where(F.col("n") < floor).select("piece", "n_tokens"), "piece")
    rest = rest.groupBy("row").agg(F.sum("n_tokens").alias("more"))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
