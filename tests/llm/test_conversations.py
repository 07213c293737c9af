"""Conversation repair against a shortest-path search, and chat formatting as an exact round trip.

All turns are made up for these tests.
"""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

import pytest

from shelfwise.llm import chat_format, conversation_repair
from shelfwise.llm.queries import tokenizer_file

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position int, shard string"
EMPTY = hashlib.sha256().hexdigest()


def conversations():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "</s>[INST] ok [/INST]", "[\\INST] \\ é.", "<</s>"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice([turn, turn, turn, None, turn + 3]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", None]), rng.choice(texts)))
    rows += [(100 + copy, turn, role, f"Turn {turn}.") for copy in range(5)
             for turn, role in enumerate(["system", *["user", "assistant"] * 2][:3 + copy % 3])]
    rows += [(200, turn, ["user", "assistant"][turn % 2], f"{turn}" + "." * (turn % 7 > 0)) for turn in range(700)]
    return rows + [(300, 0, "user", "word " * 400_000 + "."), (300, 0, "user", "word " * 400_000 + ".")]


def grouped(rows, null):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn, null if role is None else role, null if text is None else text))
    return {c: sorted(r, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, r in found.items()}


def cheapest_path(rows):
    """Faults and the cheapest repair by a search over (next row, pattern so far)."""
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, row, last, out = heapq.heappop(heap)
        if row == len(rows) and last in ("", "a"):
            break
        if (row, last) in done:
            continue
        done.add((row, last))
        steps = [(2, "I", row, role, "") for role in ("user", "assistant")]
        if row < len(rows):
            _, old, text = rows[row]
            heapq.heappush(heap, (cost + 3, audit + "D", row + 1, last, out))
            if faults[row] not in ("blank", "duplicate"):
                extra = faults[row] == "truncated"
                steps += [(extra, "K", row + 1, old, text)]
                steps += [(2 + extra, "R", row + 1, role, text) for role in ("user", "assistant")]
        for price, letter, following, role, text in steps:
            if role[0] in follows[last]:
                heapq.heappush(heap, (cost + price, audit + letter, following, role[0], (*out, f"{role}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*row, 0, "") for row in conversations()], SCHEMA)


def test_repairs_equal_a_shortest_path_search(turns):
    report = {r.conv_id: r.asDict() for r in conversation_repair.repair_report(turns).collect()}
    for conv, rows in grouped(conversations(), " ").items():
        found = report.pop(conv)
        del found["conv_id"]
        assert found == cheapest_path(rows), conv
    assert not report


def test_no_turns_give_no_report_and_no_pieces(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(none).count() == 0
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert chat_format.read_conversations(chat_format.format_conversations(none, ranks), ranks).count() == 0


@pytest.mark.parametrize("shards", [1, 5])
def test_formatted_conversations_read_back_unchanged(turns, shards):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = chat_format.format_conversations(turns, ranks, shards).persist()
    back = {r.conv_id: r for r in chat_format.read_conversations(pieces, ranks).collect()}
    expected = grouped(conversations(), "")
    assert back.keys() == expected.keys()
    for conv, rows in expected.items():
        learned = "".join(text for _, role, text in rows if role == "assistant")
        seen = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        assert (back[conv].n_turns, back[conv].turns_sha256) == (len(rows), hashlib.sha256(seen.encode()).hexdigest())
        assert (back[conv].loss_chars, back[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    stored = [r for r in pieces.collect() if 100 <= r.conv_id < 105]
    if shards == 1:
        # Five conversations with the same beginning store its five different turns once.
        assert sum(r.turn > 0 for r in stored) == 5
    assert sum(r.turn == 0 for r in stored) == 5


def test_control_strings_never_survive_escaping():
    parts = ["[INST]", "[/INST]", "</s>", "\\", "[", "/", "<", "INST]", "s>", " "]
    for text in map("".join, itertools.product(parts, repeat=4)):
        escaped = chat_format.escape(text)
        assert not any(mark in escaped for mark in (chat_format.OPEN, chat_format.CLOSE, chat_format.END))
        assert chat_format.unescape(escaped) == text
