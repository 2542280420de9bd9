"""Tests for conversation repair, using synthetic and deliberately corrupted chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.llm import conversation_repair, queries
from carekin.llm.kernels import audits
from tests.comparison import assert_rows_equal, table_to_rows
from tests.llm.corpora import read

WHITESPACE = " \t\n\v\f\r"


def brute_force_repair(shape: str) -> tuple[int, str]:
    """Return the minimum (cost, audit) over all edit scripts with up to two inserts per position."""
    inserts = [
        (2 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for symbol in shape:
        penalty = int(symbol.isupper())
        retain_ops = [
            (penalty, "K", symbol.lower()),
            (2 + penalty, "R", "u"),
            (2 + penalty, "R", "a"),
        ]
        choices += [[(3, "D", ""), *retain_ops * symbol.isalpha()], inserts]
    scripts = (zip(*script) for script in product(*choices))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def reference_repair(rows: list[tuple], defects: list[str]) -> tuple:
    """Return the optimal repair's (cost, audit, turns), tracking the full audit per last role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def step(best: dict, ops: list[tuple]) -> dict:
        candidates = defaultdict(list)
        for (state, (cost, audit, turns)), (edit_cost, edit, new_turns) in product(
            best.items(), ops
        ):
            next_state = new_turns[0][0][:1] if new_turns else state
            if not new_turns or next_state in list(transitions[state]):
                candidates[next_state].append(
                    (cost + edit_cost, audit + edit, turns + new_turns)
                )
        return {state: min(paths) for state, paths in candidates.items()}

    inserts = [(0, "", []), (2, "I", [("user", "")]), (2, "I", [("assistant", "")])]
    best = step(step({"": (0, "", [])}, inserts), inserts)
    for (role, text), defect in zip(rows, defects):
        penalty = int(defect == "truncated")
        retain_ops = [
            (2 + penalty, "R", [(new_role, text)]) for new_role in ("user", "assistant")
        ]
        retain_ops.append((penalty, "K", [(role, text)]))
        best = step(
            best, [(3, "D", []), *retain_ops * (defect not in ("blank", "duplicate"))]
        )
        best = step(step(best, inserts), inserts)
    return min(best[state] for state in ("", "a") if state in best)


def reference_results(input_rows: list[tuple]) -> tuple[list, list]:
    """Return the expected report rows and repaired turns."""
    conversations = defaultdict(list)
    report = []
    repaired = []
    for conv_id, turn, role, text in input_rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        rows = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        defects = [
            (
                "blank"
                if not text.strip(WHITESPACE)
                else (
                    "duplicate"
                    if (role, text) in rows[:i]
                    else "truncated" * (text.strip(WHITESPACE)[-1] not in ".!?")
                )
            )
            for i, (role, text) in enumerate(rows)
        ]
        cost, audit, turns = reference_repair(rows, defects)
        gaps = (
            max(turn_numbers, default=0)
            - min(turn_numbers, default=1)
            + 1
            - len(turn_numbers)
        )
        counts = map(defects.count, ["blank", "duplicate", "truncated"])
        n_illegal = sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
        )
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *counts,
                n_illegal,
                cost,
                audit,
                digest,
            )
        )
        repaired += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)
        ]
    return report, repaired


def dirty_turns() -> list[tuple]:
    """Build turns with nulls in every column, tied turn numbers, duplicates, huge text and skew."""
    rng = random.Random(0)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "tool",
        "User",
        "admin",
        "é",
        "",
        " ",
        None,
    ]
    texts = [
        None,
        "",
        WHITESPACE,
        "Again.",
        "Again. ",
        "cut off",
        "cut\n",
        "Why?\n",
        "dot.\x85",
        "\xa0",
    ]

    def make_turns(conv_id: int | None, count: int) -> list[tuple]:
        messages = (
            rng.choice([f"Line {i}!", f"Line {i}.", rng.choice(texts)])
            for i in range(count)
        )
        turn_numbers = [None, *range(-1, 2 * count)]
        return [
            (conv_id, rng.choice(turn_numbers), rng.choice(roles), text)
            for text in messages
        ]

    rows = [
        row
        for conv_id in [None, *range(120)]
        for row in make_turns(conv_id, rng.randint(1, 9))
    ]
    rows += (
        make_turns(200, 400)
        + [(201, 5, "user", "Same.")] * 30
        + [(202, None, None, None)] * 20
    )
    rows += [
        (203, -(2**63), "user", "long " * 500_000 + "."),
        (203, 2**63 - 1, "user", "ä."),
    ]
    return rows + rows[:20]


def make_conversations_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    colliding_columns = (
        "conversation",
        "piece",
        "row",
        "rows",
        "seen",
        "shape",
        "cost",
        "`odd.name`",
    )
    return df.selectExpr("*", *(f"role AS {name}" for name in colliding_columns))


@settings(deadline=None, database=None, max_examples=40)
@given(st.text("suaxSUA_=", max_size=3))
def test_repair_matches_brute_force(shape):
    actual = audits.repair(shape, audits.EMPTY, audits.CLOSED)
    assert (actual["cost"], actual["audit"]) == brute_force_repair(shape)


edits = st.lists(st.integers(0, 1), max_size=40)


@pytest.mark.parametrize("modulus", [1, 2, 3, audits.MODULUS])
@settings(deadline=None, database=None)
@given(edits, edits, edits, edits)
def test_audits_compare_lexicographically_despite_hash_collisions(
    modulus, prefix, common, left, right
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audits, "MODULUS", modulus)
        parent = audits.Audit().extended(prefix)
        first = parent.extended(common + left)
        second = parent.extended(common + right)
    assert first.precedes(second) == (left < right)
    assert bytes(first) == bytes(prefix + common + left)


def test_job_matches_reference_repair(spark, larger_sample):
    expected, _ = reference_results(table_to_rows(read(larger_sample, "conversations")))
    assert_rows_equal(queries.conversation_repairs(spark, larger_sample), expected)


def check_dirty_turns(spark) -> None:
    expected_report, expected_turns = reference_results(dirty_turns())
    conversations_df = make_conversations_df(spark, dirty_turns())
    assert_rows_equal(
        conversation_repair.build_repair_report(conversations_df), expected_report
    )
    assert_rows_equal(
        conversation_repair.repair_turns(conversations_df).drop("edit"), expected_turns
    )


def test_handles_dirty_turns(spark):
    check_dirty_turns(spark)


def test_inserts_missing_response_and_deletes_duplicate(spark):
    messages = [
        "user:Hi.",
        "user:Hi.",
        "user:Hello?",
        "assistant:Yes.",
        "tool:More",
        "assistant:No.",
    ]
    rows = [(7, 2 * turn, *line.split(":")) for turn, line in enumerate(messages)]
    report_df = conversation_repair.build_repair_report(
        make_conversations_df(spark, rows)
    )
    assert_rows_equal(
        report_df.drop("repaired_sha256"), [(7, 5, 0, 1, 1, 4, 8, "KDIKKRK")]
    )
    turns_df = conversation_repair.repair_turns(make_conversations_df(spark, rows))
    expected_edits = [
        (7, 1, "assistant", "", "insert"),
        (7, 4, "user", "More", "rerole"),
    ]
    assert_rows_equal(turns_df.filter("edit != 'keep'"), expected_edits)


def test_empty_table(spark):
    assert_rows_equal(
        conversation_repair.build_repair_report(make_conversations_df(spark, [])), []
    )
