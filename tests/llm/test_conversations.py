"""Test conversation repair against exhaustive search, with single and multiple blocks. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feeworth.llm.conversations import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from feeworth.llm.corpus import TABLE_SCHEMAS
from feeworth.llm.edit_paths import (
    CLOSING,
    START,
    EditCosts,
    find_shortest_paths,
    build_row_layers,
)
from tests.helpers import make_df, collect_sorted_rows

LOW_INSERT_COSTS = EditCosts(rerole=3, delete=3, insert=1, truncated=1)


def enumerate_repairs(turn_codes: str, costs: EditCosts, consecutive_inserts: int = 0):
    """Yield (cost, edit script, role codes) for every edit script with at most two consecutive inserts."""
    if consecutive_inserts < 2:
        for role_code, (cost, edit_script, roles) in product(
            "ua", list(enumerate_repairs(turn_codes, costs, consecutive_inserts + 1))
        ):
            if not roles.startswith(role_code):
                yield cost + costs.insert, "I" + edit_script, role_code + roles
    if not turn_codes:
        yield 0, "", ""
        return
    edits = [(costs.delete, "D", "")]
    penalty = costs.truncated * turn_codes[0].isupper()
    if turn_codes[0] != "x":
        edits += [
            (penalty, "K", turn_codes[0].lower()),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
    for (edit_cost, op_code, role_code), (cost, edit_script, roles) in product(
        edits, list(enumerate_repairs(turn_codes[1:], costs))
    ):
        if re.fullmatch("s?a?(ua)*", role_code + roles):
            yield edit_cost + cost, op_code + edit_script, role_code + roles


def reference_report(
    conv_id: int | None, rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    """Compute one conversation's expected report by memoized recursion over (cost, edit script, repaired lines)."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    defects = []
    for i, (_, role, text) in enumerate(rows):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = any(prev_row[1:] == (role, text) for prev_row in rows[:i])
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "truncated" if last_char not in ".!?" else None
            )
        )

    @cache
    def find_best_repair(
        i: int, prev_role_code: str, consecutive_inserts: int
    ) -> tuple:
        expected_role = "assistant" if prev_role_code == "u" else "user"
        candidates = []

        def add_candidate(
            cost: int, op_code: str, lines: tuple, suffix_repair: tuple
        ) -> None:
            candidates.append(
                (
                    cost + suffix_repair[0],
                    op_code + suffix_repair[1],
                    lines + suffix_repair[2],
                )
            )

        if consecutive_inserts < 2:
            add_candidate(
                costs.insert,
                "I",
                (f"{expected_role}:",),
                find_best_repair(i, expected_role[0], consecutive_inserts + 1),
            )
        if i == len(rows):
            return min(
                [*candidates, (0 if prev_role_code in ("", "a") else 10**9, "", ())]
            )
        (_, role, text), penalty = rows[i], costs.truncated * (
            defects[i] == "truncated"
        )
        add_candidate(costs.delete, "D", (), find_best_repair(i + 1, prev_role_code, 0))
        if defects[i] not in ("blank", "duplicate"):
            add_candidate(
                penalty + costs.rerole,
                "R",
                (f"{expected_role}:{text}",),
                find_best_repair(i + 1, expected_role[0], 0),
            )
            if role[:1] == expected_role[0] or (role[:1], prev_role_code) == ("s", ""):
                add_candidate(
                    penalty,
                    "K",
                    (f"{role}:{text}",),
                    find_best_repair(i + 1, role[0], 0),
                )
        return min(candidates)

    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    cost, edit_script, lines = find_best_repair(0, "", 0)
    defect_counts = [
        defects.count(defect) for defect in ("blank", "duplicate", "truncated")
    ]
    return (
        conv_id,
        gaps,
        *defect_counts,
        invalid_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_conversation(seed: int, length: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "ünknown", "", None]
    texts = [None, "", " \t\n", "Same.", "Same.", "so é", "Is it?\n", " "]
    return [
        (
            rng.choice([None, *range(2 * length)]),
            rng.choice(roles),
            (
                rng.choice(texts)
                if rng.random() < 0.3
                else f"Line {rng.randrange(99)}{rng.choice('..!? ')}"
            ),
        )
        for _ in range(length)
    ]


@settings(deadline=None, max_examples=150)
@given(st.text("suaoSUAx", max_size=4), st.builds(EditCosts, *[st.integers(1, 5)] * 4))
def test_shortest_path_minimizes_cost_and_breaks_ties_lexicographically(
    turn_codes, costs
):
    valid_repairs = [
        repair[:2]
        for repair in enumerate_repairs(turn_codes, costs)
        if re.fullmatch("(s?(ua)+)?", repair[2])
    ]
    (path,) = find_shortest_paths(build_row_layers(turn_codes + CLOSING, costs), START)
    assert (path.cost, path.letters) == min(valid_repairs)


@pytest.mark.parametrize(
    ("costs", "block_rows"),
    [(EditCosts(), 1024), (LOW_INSERT_COSTS, 1024), (LOW_INSERT_COSTS, 5)],
)
def test_report_matches_reference_for_any_block_size(
    spark, scattered, costs, block_rows
):
    conversations = {
        conv_id: random_conversation(conv_id, 1 + conv_id % 9) for conv_id in range(80)
    }
    conversations |= {
        None: random_conversation(-1, 7),
        100: random_conversation(100, 90),
        101: [(3, "user", "Again.")] * 30,
    }
    turns_df = make_df(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
        TABLE_SCHEMAS["conversations"],
    )
    report_df = build_repair_report(repair_conversations(turns_df, costs, block_rows))
    assert {row[0]: tuple(row) for row in report_df.collect()} == {
        x: reference_report(x, conversations[x], costs) for x in conversations
    }


def test_repair_renumbers_turns_preserves_long_text_and_ignores_extra_columns(spark):
    long_text = "word " * 400_000 + "end."
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi."),
        (7, 1, "user", "Hi."),
        (7, 4, "user", long_text),
    ]
    turns_df = make_df(
        spark, [*rows, (8, 0, "assistant", "Alone.")], TABLE_SCHEMAS["conversations"]
    )
    conflicting_columns_df = turns_df.withColumns(
        dict.fromkeys(
            ["conv", "rows", "block", "audit", "position", "count"], F.lit("extra")
        )
    )
    assert collect_sorted_rows(
        extract_repaired_turns(repair_conversations(conflicting_columns_df))
    ) == [
        (7, 0, "system", "Be brief.", "K", 0),
        (7, 1, "user", "Hi.", "K", 1),
        (7, 2, "assistant", long_text, "R", 4),
    ]
    assert (
        build_repair_report(
            repair_conversations(turns_df.filter("conv_id = 9"))
        ).collect()
        == []
    )


def test_gap_count_is_null_on_overflow(spark):
    turns_df = make_df(
        spark,
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Bye.")],
        TABLE_SCHEMAS["conversations"],
    )
    assert collect_sorted_rows(
        build_repair_report(repair_conversations(turns_df)), "gaps", "audit"
    ) == [(None, "KK")]
