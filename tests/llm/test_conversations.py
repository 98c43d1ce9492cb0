"""Test conversation repair against a brute-force search over edit sequences. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, row_multiset
from tests.support import settings
from wattledger.llm import conversations
from wattledger.llm.conversations import (
    DEFAULT_COSTS,
    FAULTS,
    ConversationRepair,
    hash_transcripts,
)
from wattledger.llm.corpus import store
from wattledger.llm.edit_search import (
    CLOSED,
    END,
    OPENING,
    UNUSABLE,
    EditCosts,
    find_min_cost_path,
    build_steps_by_symbol,
)

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
LOW_INSERT_COSTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


class RepairResult(NamedTuple):
    report: tuple
    turns: list
    sha256: str


def candidate_edits(role, fault, costs):
    """Return the allowed edits for a turn as (edit code, cost, resulting roles) tuples."""
    penalty = costs.truncated * (fault == "truncated")
    keep_edits = [
        ("K", penalty, [role]),
        *(
            ("R", costs.rerole + penalty, [new_role])
            for new_role in ("user", "assistant")
        ),
    ]
    return [
        ("D", costs.delete, []),
        *([] if fault in ("blank", "duplicate") else keep_edits),
    ]


def find_best_edits(turns, costs, exhaustive=False):
    """Find the minimum-cost edit sequence by extending all valid prefixes turn by turn.

    Unless ``exhaustive`` is set, only the best prefix per last role is kept at each step.
    """
    inserted_roles = [
        roles
        for size in range(3)
        for roles in product(("user", "assistant"), repeat=size)
    ]
    inserts = [
        ("I" * len(roles), costs.insert * len(roles), list(roles))
        for roles in inserted_roles
    ]
    prefixes = [(0, "", [])]
    for choices in [
        inserts,
        *(
            edits
            for turn in turns
            for edits in (candidate_edits(*turn, costs), inserts)
        ),
    ]:
        pairs = product(prefixes, choices)
        extended = [
            (cost + edit_cost, audit + edit, roles + new_roles)
            for (cost, audit, roles), (edit, edit_cost, new_roles) in pairs
        ]
        prefixes = sorted(
            (
                prefix
                for prefix in extended
                if VALID_ROLE_PREFIX.fullmatch(role_initials(prefix[2]))
            ),
            reverse=True,
        )
        if not exhaustive:
            prefixes = {
                role_initials(prefix[2][-1:]): prefix for prefix in prefixes
            }.values()
    return min(
        prefix
        for prefix in prefixes
        if VALID_ROLE_SEQUENCE.fullmatch(role_initials(prefix[2]))
    )


def role_initials(roles):
    return "".join(role[:1] or "?" for role in roles)


def reference_repair(rows, costs=DEFAULT_COSTS):
    """Compute the expected repair for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, *_ in rows if has_turn}
    messages = [row[2:] for row in rows]
    faults = []
    for position, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault_flags = (
            not stripped,
            (role, text) in messages[:position],
            not stripped.endswith((".", "!", "?")),
        )
        faults.append(
            next(
                (fault for fault, has_fault in zip(FAULTS, fault_flags) if has_fault),
                None,
            )
        )
    cost, audit, roles = find_best_edits(
        [(role, fault) for (role, _), fault in zip(messages, faults)], costs
    )
    original_texts = (text for _, text in messages)
    texts = [(edit, "" if edit == "I" else next(original_texts)) for edit in audit]
    turns = list(zip(roles, [text for edit, text in texts if edit != "D"], strict=True))
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        "".join(pair) not in ("su", "ua", "au")
        for pair in pairwise(role_initials(role for role, _ in messages))
    )
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return RepairResult(
        (gaps, *map(faults.count, FAULTS), invalid_transitions, cost, audit),
        turns,
        digest,
    )


def conversation_rows():
    rng, rows = random.Random(41), []
    roles = ["user", "assistant"] * 6 + [
        "system",
        "system",
        "agent",
        "User",
        "tool",
        "",
        None,
    ]
    for conv_id, length in [
        *((i, rng.randint(1, 12)) for i in range(150)),
        (None, 30),
        (-1, 600),
    ]:
        for i in range(length):
            text = f"Line {rng.randrange(2 * length)}" + rng.choice(
                [".", ".", ".", "!", "? ", ".\n", "", ".\xa0"]
            )
            turn = rng.choice([i] * 8 + [i // 4, -i, None])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else text,
                )
            )
    long_rows = [
        (-2, i, "user", "Very long. " * 50_000 + suffix)
        for i, suffix in enumerate(["A.", "B.", "A."])
    ]
    return [*rows, *rows[::25], *long_rows, *[(-3, 7, "user", "Again.")] * 40]


@pytest.mark.parametrize(
    "costs", [DEFAULT_COSTS, LOW_INSERT_COSTS, EditCosts(0, 0, 1, 0)]
)
def test_min_cost_path_matches_exhaustive_search(costs):
    steps = build_steps_by_symbol(costs)
    for symbols in (
        sequence
        for size in range(4)
        for sequence in product(f"suaoSUA{UNUSABLE}", repeat=size)
    ):
        turns = [
            (
                symbol.lower(),
                "blank" if symbol == UNUSABLE else "truncated" * symbol.isupper(),
            )
            for symbol in symbols
        ]
        best = find_min_cost_path(
            [steps[symbol] for symbol in (*symbols, END)], OPENING, CLOSED
        )
        assert (
            (best.cost, best.audit)
            == find_best_edits(turns, costs, exhaustive=True)[:2]
            == find_best_edits(turns, costs)[:2]
        )


@pytest.mark.parametrize(
    "costs, segment_turns",
    [(DEFAULT_COSTS, 256), (DEFAULT_COSTS, 3), (LOW_INSERT_COSTS, 7)],
)
def test_reports_and_turns_match_reference_regardless_of_segment_size(
    spark, costs, segment_turns
):
    rows = conversation_rows()
    rows_by_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_id[conv_id].append(row)
    expected = {
        conv_id: reference_repair(conv_rows, costs)
        for conv_id, conv_rows in rows_by_id.items()
    }
    repair = ConversationRepair(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA), costs, segment_turns
    )
    assert row_multiset(repair.report()) == Counter(
        (conv_id, *result.report) for conv_id, result in expected.items()
    )
    turns = [
        (conv_id, position, *turn)
        for conv_id, result in expected.items()
        for position, turn in enumerate(result.turns)
    ]
    assert row_multiset(
        repair.turns(), "conv_id", "position", "role", "text"
    ) == Counter(turns)
    assert row_multiset(hash_transcripts(repair.turns())) == {
        (conv_id, result.sha256): 1
        for conv_id, result in expected.items()
        if result.turns
    }


def test_repairs_known_conversation_with_conflicting_columns(spark):
    messages = [
        ("system", "Be brief."),
        *[("user", text) for text in ("Hi!", "Hi!", "Hello.", " ", "So")],
    ]
    df = spark.createDataFrame(
        [(1, 2 * turn, *message) for turn, message in enumerate(messages)],
        CONVERSATION_SCHEMA,
    )
    repair = ConversationRepair(
        df.withColumns(
            dict.fromkeys(
                [*CONFLICTING_COLUMN_NAMES, "chat", "segment", "cost"], lit(0)
            )
        )
    )
    assert row_multiset(repair.report()) == {(1, 5, 1, 1, 1, 4, 7, "KKDRDD"): 1}
    assert sorted(map(tuple, repair.turns().collect())) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hi!", "K", 2),
        (1, 2, "assistant", "Hello.", "R", 6),
    ]


def test_duplicate_rows_are_aggregated_before_sort_and_distributed_across_tasks(
    spark, monkeypatch
):
    messages = [
        (0, "user", "Hi."),
        *[(1, "assistant", "Again.")] * 2000,
        (2, "user", "Bye."),
        (3, "assistant", "Bye."),
    ]
    stored_dfs = {}
    monkeypatch.setattr(
        conversations,
        "store",
        lambda df, purpose: stored_dfs.setdefault(purpose, store(df, purpose)),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repair = ConversationRepair(
            spark.createDataFrame([(1, *row) for row in messages], CONVERSATION_SCHEMA),
            segment_turns=16,
        )
    assert stored_dfs["turns"].count() == 4
    sizes = (
        stored_dfs["segments"]
        .groupBy(input_file_name())
        .agg(F.max(F.size("rows")), F.sum(F.size("rows")))
        .collect()
    )
    assert all(
        max_segment_rows <= 16 and task_rows < 500
        for _, max_segment_rows, task_rows in sizes
    )
    assert row_multiset(repair.report(), "duplicate", "cost", "audit") == {
        (1999, 3998, f"KK{'D' * 1999}KK"): 1
    }


def test_gap_count_is_null_on_int64_overflow(spark):
    df = spark.createDataFrame(
        [(1, -(2**63), "user", "Well?"), (1, 2**63 - 1, "assistant", "Yes.")],
        CONVERSATION_SCHEMA,
    )
    assert row_multiset(ConversationRepair(df).report(), "gaps", "audit") == {
        (None, "KK"): 1
    }


def test_empty_input_returns_no_rows(spark):
    repair = ConversationRepair(spark.createDataFrame([], CONVERSATION_SCHEMA))
    assert repair.report().collect() == hash_transcripts(repair.turns()).collect() == []
