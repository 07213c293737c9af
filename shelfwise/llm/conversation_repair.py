"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A repaired conversation follows the pattern *optional system turn, then one or
more pairs of user and assistant*, or is empty. Turns can be

* kept (``K``, free),
* given the role user or assistant (``R``, 2),
* deleted (``D``, 3; blank and repeated turns must be),
* or inserted without text, as user or assistant (``I``, 2).

A cut-off turn that stays costs 1 more.

The repair is a weighted parse. A symbol ``(p, q)`` of the grammar stands for
the edited turns that lead from place ``p`` of the pattern to place ``q``, and
the rules are ``(p, q) -> (p, r) (r, q)``. A span of turns has a cell with the
cheapest edits of every symbol, insertions before and after included; equal
costs go to the smallest text of edit letters. Cells are combined bottom-up:
spans of one turn, then two, four and so on. The rules hold for every way to
cut a span in two, so one cut gives the best edits, and a conversation of n
turns needs 2n cells instead of one for each of its n * n spans.

Texts never leave Spark's own operators: the parser sees one letter a turn.
"""

from __future__ import annotations

import functools
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import WORD, joined_sha256, turns_in_order
from shelfwise.session import cut_lineage

# Places of the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = PLACES = range(4)
# The place to which a turn of each role leads.
STEPS = {
    "s": {START: OPENED},
    "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED},
    "a": {ASKED: ANSWERED},
}
COMPLETE = (START, ANSWERED)
RIGHT_PAIRS = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# Turns of a conversation whose letters are gathered together first.
SPAN = 1 << 16

Cell = tuple[tuple[int, str] | None, ...]


def _cell(edits: list[tuple[int, int, int, str]]) -> Cell:
    """The best ``(cost, letters)`` for each pair of places, from (from, to, cost, letters)."""
    best = {}
    for p, q, cost, letters in edits:
        best[p, q] = min(best.get((p, q), (cost, letters)), (cost, letters))
    return tuple(best.get((p, q)) for p in PLACES for q in PLACES)


@functools.lru_cache(maxsize=1 << 16)
def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    n = len(PLACES)
    return _cell([
        (p, q, a[0] + b[0], a[1] + b[1])
        for p in PLACES for r in PLACES if (a := left[p * n + r]) for q in PLACES if (b := right[r * n + q])])


def _insertions() -> Cell:
    """Nothing, or the inserted turns that lead from one place to another."""
    one = [(p, q, INSERT, "I") for role in "ua" for p, q in STEPS[role].items()]
    cell = _cell([(p, p, 0, "") for p in PLACES] + one)
    while (longer := _join(cell, cell)) != cell:
        cell = longer
    return cell


@functools.lru_cache(maxsize=None)
def _turn(letter: str) -> Cell:
    """The cell of one turn: its role's initial, in upper case if cut off, or ``x`` if it has to go."""
    edits = [(p, p, DELETE, "D") for p in PLACES]
    if letter != "x":
        extra = CUT_OFF * letter.isupper()
        edits += [(p, q, extra, "K") for p, q in STEPS.get(letter.lower(), {}).items()]
        edits += [(p, q, REROLE + extra, "R") for role in "ua" for p, q in STEPS[role].items()]
    return _join(_join(_insertions(), _cell(edits)), _insertions())


def cheapest_repair(letters: str) -> tuple[int, str]:
    """Cost and edit letters of the best repair of a conversation given by one letter a turn.

    ``s``, ``u`` and ``a`` are sound turns, ``S``, ``U`` and ``A`` cut-off ones,
    ``x`` has to be deleted; ``o`` and ``O`` stand for any other role.
    """
    cells = [_turn(c) for c in letters]
    while len(cells) > 1:
        cells = [_join(a, b) if b else a for a, b in zip_longest(cells[::2], cells[1::2])]
    return min(c for q in COMPLETE if (c := cells[0][q])) if cells else (0, "")


def _edited_turns(letters: str, edits: str) -> list[dict]:
    """For each turn that the repair leaves: its place in the input (none if inserted) and its new role (none if kept)."""
    turns, position, state = [], 0, START
    for edit in edits:
        position += edit != "I"
        if edit == "D":
            continue
        role = letters[position - 1].lower() if edit == "K" else "a" if state == ASKED else "u"
        state = STEPS[role][state]
        turns.append({"position": None if edit == "I" else position,
                      "new_role": None if edit == "K" else {"u": "user", "a": "assistant"}[role]})
    return turns


PLAN = "cost bigint, audit string, turns array<struct<position: int, new_role: string>>"


def _plan(letters: pa.Array) -> pa.Array:
    rows = []
    for text in letters.to_pylist():
        cost, audit = cheapest_repair(text)
        rows.append({"cost": cost, "audit": audit, "turns": _edited_turns(text, audit)})
    entry = pa.struct([("position", pa.int32()), ("new_role", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(entry))]))


def _initial() -> Column:
    first = F.substring("role", 1, 1)
    return F.when(first.isin(*STEPS), first).otherwise("o")


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, position, fault``, stored.

    ``position`` counts a conversation's rows by turn (nulls first), role and
    text. ``fault`` is the first that applies: 'blank' (no word), 'duplicate'
    (an earlier row has the same role and text), 'truncated' (the last
    character other than white space is not one of ``.!?``), or null. A null
    role or text counts as one space.
    """
    placed = turns_in_order(turns.fillna(" ", ["role", "text"]))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank").when(seen > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return cut_lineage(placed.withColumn("fault", fault))


def plan_repairs(found: DataFrame) -> DataFrame:
    """Per conversation of ``find_faults``: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns``.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring rows whose roles may not follow each other.
    ``audit`` has one letter for every edit, ``turns`` what is left.
    """
    sound = F.col("fault").isNull()
    letter = F.when(sound, _initial()).when(F.col("fault") == "truncated", F.upper(_initial())).otherwise("x")
    coded = found.select("conv_id", F.floor(F.col("position") / SPAN).alias("span"), "position",
                         F.concat(letter, _initial()).alias("code"))
    # Two letters a turn, gathered span by span: its state for the parser and the initial of its role.
    spans = coded.groupBy("conv_id", "span").agg(F.expr("listagg(code, '') WITHIN GROUP (ORDER BY position)").alias("codes"))
    coded = spans.groupBy("conv_id").agg(F.expr("listagg(codes, '') WITHIN GROUP (ORDER BY span)").alias("codes"))
    letters, initials = (F.regexp_replace("codes", "(.)(.)", part) for part in ("$1", "$2"))
    pairs = F.length("codes") / 2 - 1 - sum(
        F.regexp_count(initials, F.lit(f"{pair[0]}(?={pair[1]})")) for pair in RIGHT_PAIRS)
    plans = coded.select("conv_id", pairs.cast("bigint").alias("illegal"), F.arrow_udf(_plan, PLAN)(letters).alias("plan"))
    counts = found.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")])
    return counts.join(plans, "conv_id").select(*counts.columns, "illegal", "plan.*")


def repaired_turns(found: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, turns numbered from 1.

    Kept and re-roled turns have their own text, inserted ones none.
    """
    left = plans.select("conv_id", F.posexplode("turns").alias("n", "edit")).select(
        "conv_id", (F.col("n") + 1).alias("n"), "edit.*")
    rows = found.select("conv_id", "position", "role", "text")
    return left.join(rows, ["conv_id", "position"], "left").select(
        "conv_id", F.col("n").alias("turn"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired text.

    ``turns`` has ``conv_id`` (not null), ``turn``, ``role`` and ``text``; other
    columns are ignored. ``repaired_sha256`` is taken of the repaired turns as
    ``role:text``, joined by line breaks; a conversation of which nothing is
    left has the digest of an empty text. An empty table gives an empty report.
    """
    found = find_faults(turns)
    plans = cut_lineage(plan_repairs(found))
    lines = repaired_turns(found, plans).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = joined_sha256(lines, "conv_id", "turn", "line")
    return plans.drop("turns").join(digests, "conv_id", "left").select(
        *[c for c in plans.columns if c != "turns"],
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
