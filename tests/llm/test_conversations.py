"""Conversation repair against a plain search over all edits. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from cadence.llm.conversations import conversation_report
from cadence.llm.turn_edits import KINDS, START, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, part int, edits string"
BLANKS = " \t\n\x0b\x0c\r"


def plain_report(turns: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in turns))
    seen, faults = set(), []
    for *_, role, text in rows:
        end = text.strip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, before: str, inserted: int):
        """Lowest (cost, letters, repaired turns) from turn i on, after a turn of role initial ``before``."""
        found = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        if inserted < 3:
            new = {"": "user", "s": "user", "u": "assistant", "a": "user"}[before]
            if rest := best(i, new[0], inserted + 1):
                found.append((5 + rest[0], "I" + rest[1], (f"{new}:", *rest[2])))
        if i < len(rows):
            role, text = rows[i][2:]
            if rest := best(i + 1, before, 0):
                found.append((2 + rest[0], "D" + rest[1], rest[2]))
            for new, letter, cost in [(role, "K", 0), ("user", "R", 1), ("assistant", "R", 1)]:
                legal = new and before + new[0] in ("s", "u", "su", "ua", "au")
                if legal and faults[i] in ("", "truncated") and (rest := best(i + 1, new[0], 0)):
                    found.append((cost + 5 * (faults[i] == "truncated") + rest[0], letter + rest[1], (f"{new}:{text}", *rest[2])))
        return min(found) if found else None

    cost, letters, lines = best(0, "", 0)
    numbers = {t for known, t, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_turns(seed: int, conversations: int, longest: int) -> list[tuple]:
    r = random.Random(seed)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "a\x1f.", "日本.", "ends. \x1f"]
    rows = [
        (c, r.choice([t, t, t, t + 1, None]), ["user", "assistant"][t % 2] if r.random() < 0.7 else r.choice(roles), r.choice(texts) if r.random() < 0.5 else f"Turn {t}.", 0, "")
        for c in range(conversations)
        for t in range(r.randrange(longest))
    ]
    rows += [(None, t, "user", "No id.", 0, "") for t in range(3)] + rows[:5]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("part_bits", [12, 1])
def test_report_matches_plain_search(spark, part_bits):
    """With parts of two turns, conversations pass through in pieces."""
    rows = made_turns(part_bits, 150, 14)
    ids = spark.createDataFrame(rows + [(999, 0, "user", "Dropped.", 0, "")], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in conversation_report(spark.createDataFrame(rows, SCHEMA), ids, part_bits).collect()}
    assert found == {c: plain_report([r for r in rows if r[0] == c]) for c in {r[0] for r in rows} | {999}}


def test_edits_of_a_long_conversation_are_found_by_parts():
    """Whatever the parts, the edits are those of the whole conversation."""
    r = random.Random(5)
    codes = bytes(r.choice([1, 2, 1, 2, 0, 3, 5, 6, 9, 13]) for _ in range(5000))
    whole = cheapest_edits(codes, 0, START, True)
    assert sum(KINDS[codes[at] % 4] != "?" for _, _, at in whole[0] if at >= 0) > 4000
    kept = "".join(kind or KINDS[codes[at] % 4] for letter, kind, at in whole[0] if letter != "D")
    assert kept.removeprefix("s") == "ua" * (len(kept) // 2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_report(empty, empty).collect() == []
