"""Conversations as token sequences that store shared beginnings once.

Conversations that begin with the same turns form a prefix tree. Sorted by
the hashes of their turns, they stand in the tree's depth-first order, and what
a conversation shares with all earlier ones is what it shares with the one just
before it. So the tree is never built: each conversation adds the turns that
its predecessor lacks, and a closing mark of its own.

The sorted conversations are cut into shards of about equal numbers. A shard is
one token sequence, complete in itself: a tree that reaches into the next shard
begins there anew. Every piece (one turn, or a closing mark) says where it lies
in the sequence, the position id of its first token, and the intervals of
earlier tokens that it attends to: exactly its ancestors. Trained with these, a
conversation sees what it would see alone.

A turn reads ``[INST]role``, a line break, the text and ``[/INST]``; a
conversation ends with ``</s>``. Such strings inside a text get a backslash
after their opening characters, or one more if they have some, so the text can
be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import turns_in_order
from shelfwise.llm.training_order import bpe_encoding
from shelfwise.session import cut_lineage

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = re.compile(r"(\[/?|</)(\\*)(INST\]|s>)")
_ESCAPED = re.compile(r"(\[/?|</)\\(\\*)(INST\]|s>)")

PIECE = ("shard int, start bigint, conv_id bigint, turn int, position_id bigint, tokens array<int>, "
         "loss_start int, loss_end int, attends array<struct<start: bigint, end: bigint>>")
CONVERSATION = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint")
ROWS_AT_ONCE = 500


def escape(text: str) -> str:
    """The text without control strings."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return escape(role.encode("unicode_escape").decode()) + "\n"


def _role(line: str) -> str:
    return unescape(line).encode().decode("unicode_escape")


def depth_first_order(placed: DataFrame, shards: int) -> DataFrame:
    """``conv_id, n_turns, shard, nth, shared``: where a conversation comes, and how many turns the one before it has given.

    ``placed`` holds turns with their ``position``. Only hashes are gathered,
    16 bytes a turn. Conversations that are alike are told apart by their id,
    so any number of copies can be cut into shards.
    """
    turn = F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary")))
    path = F.array_sort(F.collect_list(F.struct("position", turn.alias("hash"))))
    paths = placed.groupBy("conv_id").agg(path.alias("path")).select("conv_id", F.col("path.hash").alias("path"))
    ordered = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    ordered = cut_lineage(ordered)
    in_shard = Window.partitionBy("shard").orderBy("path", "conv_id")
    same = F.zip_with("path", F.lag("path").over(in_shard), lambda a, b: a.eqNullSafe(b))
    first_other = F.when(F.lag("path").over(in_shard).isNull(), 1).otherwise(F.array_position(same, False))
    shared = F.when(first_other == 0, F.size("path")).otherwise(first_other - 1)
    return cut_lineage(ordered.select(
        "conv_id", F.size("path").alias("n_turns"), "shard", F.row_number().over(in_shard).alias("nth"),
        shared.cast("int").alias("shared")))


@dataclass
class _Step:
    """A piece on the way from the root: tokens up to its end, and the intervals that hold them."""

    tokens: int = 0
    intervals: list[tuple[int, int]] = field(default_factory=list)

    def then(self, start: int, end: int) -> _Step:
        before = self.intervals
        if before and before[-1][1] == start:
            return _Step(self.tokens + end - start, [*before[:-1], (before[-1][0], end)])
        return _Step(self.tokens + end - start, [*before, (start, end)])


def format_conversations(turns: DataFrame, ranks: bytes, shards: int | None = None) -> DataFrame:
    """The pieces of all conversations, one row each; see the module's description.

    ``turns`` has ``conv_id`` (not null), ``turn``, ``role`` and ``text``; other
    columns are ignored. Rows follow each other by turn, nulls first, then role
    and text, repeated rows included. A null role or text is an empty one.
    ``ranks`` is a byte-level vocabulary as a rank file. ``tokens[loss_start:
    loss_end]`` is the text of an assistant turn; elsewhere both are 0. The
    closing mark of a conversation has the turn 0. No turns give no pieces.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = turns_in_order(turns.fillna("", ["role", "text"]))
    order = depth_first_order(placed, shards)
    columns = ["shard", "nth", "position", "shared", "conv_id", "role", "text"]
    new = placed.join(order, "conv_id").where("position > shared").select(columns)
    ends = order.select("shard", "nth", (F.col("n_turns") + 1).alias("position"), "shared", "conv_id",
                        F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    pieces = new.unionByName(ends).repartitionById(shards, "shard").sortWithinPartitions("shard", "nth", "position")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe_encoding(ranks).encode_ordinary
        opening, closing, end = encode(OPEN), encode(CLOSE), encode(END)
        path, now, at = [_Step()], None, 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for shard, nth, position, shared, conv_id, role, text in zip(
                        *(c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)):
                    if now != (shard, nth):
                        at = at if now and now[0] == shard else 0
                        path, now = path[:shared + 1], (shard, nth)
                    head, body = end, []
                    if role is not None:
                        head, body = opening + encode(_role_line(role)), encode(escape(text))
                    tokens = head + body + (closing if role is not None else [])
                    loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                    before = path[-1]
                    rows.append((shard, at, conv_id, position if role is not None else 0, before.tokens, tokens, *loss,
                                 [{"start": a, "end": b} for a, b in before.intervals]))
                    path.append(before.then(at, at + len(tokens)))
                    at += len(tokens)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([
        ("shard", pa.int32()), ("start", pa.int64()), ("conv_id", pa.int64()), ("turn", pa.int32()),
        ("position_id", pa.int64()), ("tokens", pa.list_(pa.int32())), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
        ("attends", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    return pieces.mapInArrow(write, PIECE)


class _Reader:
    """What has been read from the root to the end of one piece, as counts and running digests."""

    def __init__(self, before: _Reader | None = None):
        self.end = 0
        self.turns, self.tokens, self.chars, self.loss_chars = (
            (before.turns, before.tokens, before.chars, before.loss_chars) if before else (0, 0, 0, 0))
        self.text = before.text.copy() if before else hashlib.sha256()
        self.loss = before.loss.copy() if before else hashlib.sha256()

    def read(self, decode, tokens: list[int], loss: slice) -> None:
        piece = decode(tokens).decode()
        self.tokens += len(tokens)
        self.chars += len(piece)
        if piece == END:
            return
        role, _, text = piece.removeprefix(OPEN).removesuffix(CLOSE).partition("\n")
        self.turns += 1
        self.text.update(f"{_role(role)}\n{unescape(text)}\n".encode())
        learned = unescape(decode(tokens[loss]).decode())
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())


def read_conversations(pieces: DataFrame, ranks: bytes) -> DataFrame:
    """What each conversation of ``format_conversations`` sees and learns, read back from its tokens.

    ``turns_sha256`` is a digest of every turn as role, line break, text, line
    break; ``loss_sha256`` and ``loss_chars`` cover the text to be learned;
    ``formatted_chars`` counts the characters of the whole. A conversation is
    followed along the intervals that its pieces attend to. Fails when these
    and the position ids disagree.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = bpe_encoding(ranks).decode_bytes
        path, current = [_Reader()], None
        for batch in batches:
            rows = []
            for shard, start, conv_id, turn, position_id, tokens, low, high, attends in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    path, current = [_Reader()], shard
                parent = attends[-1]["end"] if attends else 0
                while path[-1].end > parent:
                    path.pop()
                if not path[-1].tokens == position_id == sum(i["end"] - i["start"] for i in attends):
                    raise ValueError(f"conversation {conv_id}, turn {turn}: intervals and position id disagree")
                seen = _Reader(path[-1])
                seen.read(decode, tokens, slice(low, high))
                seen.end = start + len(tokens)
                path.append(seen)
                if turn == 0:
                    rows.append((conv_id, seen.turns, seen.text.hexdigest(), seen.loss_chars, seen.loss.hexdigest(), seen.chars))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in CONVERSATION.split(", ")])

    return pieces.repartition("shard").sortWithinPartitions("shard", "start").mapInArrow(follow, CONVERSATION)
