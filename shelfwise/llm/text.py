"""Helpers shared by the operators over document texts.

A word is a run of characters other than space and the control characters
tab to carriage return. On UTF-8 bytes that is exactly ``bytes.split()``, and
``bytes.lower()`` changes A to Z only, so the Python operators work on bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import rank_within_groups

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def per_text(schema: str, compute: Callable[[list[bytes | None]], Sequence]) -> Callable[[Column | str], Column]:
    """A struct column computed from whole UTF-8 texts, one Arrow batch at a time.

    ``compute`` gets a batch's texts as bytes (or None) and returns one list or
    array per field of ``schema``. The call is marked non-deterministic so that
    Spark never evaluates it twice for two fields or a pushed-down filter.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def run(texts: pa.Array) -> pa.Array:
        columns = compute(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    udf = F.arrow_udf(run, schema).asNondeterministic()
    return lambda text: udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def beside(rows: DataFrame, *results: str) -> DataFrame:
    """The columns of the struct ``doc``, then the named result columns.

    Columns of ``doc`` with the name of a result, in any case, give way to it.
    """
    taken = {r.lower() for r in results}
    kept = [F.col(f"doc.`{c}`") for c in rows.schema["doc"].dataType.names if c.lower() not in taken]
    return rows.select(*kept, *results)


def turns_in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, position``: every row's place in its conversation, from 1.

    Rows are ordered by turn (nulls first), role and text; rows alike in all of
    them may change places. A long conversation is ordered by several tasks.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return rank_within_groups(turns.select("conv_id", "turn", "role", "text"), ["conv_id"], order, "position")


def joined_sha256(lines: DataFrame, key: str, order: str, line: str, separator: str = "\n") -> DataFrame:
    """``key, sha256`` of each key's lines, put in order and joined by ``separator``.

    The lines stream by in order and are hashed one by one, so a long key's
    text is never held in memory. ``key`` is a bigint without nulls.
    """
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k == current:
                    digest.update(between)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = k, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [key, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], [key, "sha256"])

    streamed = lines.repartition(key).sortWithinPartitions(key, order).select(key, line)
    return streamed.mapInArrow(run, f"{key} bigint, sha256 string")
