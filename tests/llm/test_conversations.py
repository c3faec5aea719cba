"""Tests for conversation repair. All chat turns in this module are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, lit

from kpiwatch.llm.conversations import (
    FAULTS,
    compute_edit_script,
    build_repair_report,
    apply_edit_script,
)
from kpiwatch.llm.queries import read_table
from kpiwatch.llm.role_grammar import EditCosts, chained, crossings
from tests.helpers import physical_plan, collect_sorted_rows, setting
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, with_clashing_columns

ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "User", "ai", "", None]
)
TEXTS = ["Yes.", "No!\n", "Why? \t", "Well", "Cut. off", "é.\xa0", "", " \x0b", None]
SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def table(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def messy_rows(seed, n_conversations):
    rng = random.Random(seed)
    choice = rng.choice
    rows = [
        (
            conv_id,
            choice([n] * 6 + [None, -4, n + 1]),
            choice(ROLES),
            choice(TEXTS + [f"{n}."] * 9),
        )
        for conv_id in [None, *range(n_conversations)]
        for n in range(rng.randint(1, 7))
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 15)


def expected_report_and_turns(rows):
    """Compute the expected report rows and repaired turns by brute force."""
    reports, repaired_rows = [], []
    rows = sort_rows(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    for conv_id, conv_rows in itertools.groupby(rows, key=lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*conv_rows)
        turns = list(zip(roles, texts))
        turn_numbers = set(turn_numbers) - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(list(brute_force.turn_faults(turns)).count, FAULTS)
        n_invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(roles)
        )
        cost, audit, repaired_turns = brute_force.min_cost_repair(turns)
        reports.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit)
        )
        repaired_rows += [
            (conv_id, index, *turn) for index, turn in enumerate(repaired_turns)
        ]
    return reports, repaired_rows


def test_edit_script_covers_each_edit_type(spark):
    turns = [
        ("system", "Be kind."),
        ("assistant", "Hello."),
        ("user", "Hi"),
        ("user", "Hi"),
    ]
    turns += [("tool", "42."), ("assistant", " "), ("user", "Bye.")]
    edits_df = compute_edit_script(
        table(spark, [(1, 2 * n, *turn) for n, turn in enumerate(turns)])
    )
    assert collect_sorted_rows(
        edits_df, "position", "step", "edit", "turn", "role", "text", "cost", "fault"
    ) == [
        (1, 0, "K", 0, "system", "Be kind.", 0, None),
        (2, 0, "I", None, "user", "", 3, None),
        (2, 1, "K", 2, "assistant", "Hello.", 0, None),
        (3, 0, "K", 4, "user", "Hi", 3, "truncated"),
        (4, 0, "D", 6, "user", "Hi", 4, "duplicate"),
        (5, 0, "R", 8, "assistant", "42.", 3, None),
        (6, 0, "D", 10, "assistant", " ", 4, "blank"),
        (7, 0, "K", 12, "user", "Bye.", 0, None),
        (7, 1, "I", None, "assistant", "", 3, None),
    ]


@pytest.mark.parametrize("segment_turns", [256, 2], ids=["whole", "in_segments"])
def test_malformed_conversation_repairs_match_brute_force(spark, segment_turns):
    rows = messy_rows(1, 150)
    conflicting_columns = dict.fromkeys(
        ("position", "fault", "choice", "symbol", "long_id"), lit("theirs")
    )
    turns_df = with_clashing_columns(table(spark, rows)).withColumns(
        conflicting_columns
    )
    edits_df, (expected_report, expected_turns) = compute_edit_script(
        turns_df, EditCosts(), segment_turns
    ), expected_report_and_turns(rows)
    assert collect_sorted_rows(build_repair_report(edits_df)) == expected_report
    assert collect_sorted_rows(apply_edit_script(edits_df)) == expected_turns


def test_segmented_parse_breaks_ties_like_full_parse():
    rng = random.Random(2)
    for costs in [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 9, 1, 20)] * 60:
        segments = [
            "".join(rng.choices("suuaaoUAx", k=rng.randint(1, 4))) for _ in range(5)
        ]
        segments = ["^" + segments[0], *segments[1:-1], segments[-1] + "$"]
        segment_paths = [crossings(segment, costs) for segment in segments]
        (expected,) = crossings("".join(segments), costs)
        (best,) = chained([[path[:3] for path in paths] for paths in segment_paths])
        script = [
            choice
            for paths, i in zip(segment_paths, best.choices)
            for choice in paths[i].choices
        ]
        assert (best.cost, script) == (expected.cost, expected.choices)


def test_handles_skewed_conversation_and_long_turns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(6000) if n != 511
    ]
    rows += [rows[0]] * 3000 + [(2, n, "user", long_text + "..?"[n]) for n in range(3)]
    assert collect_sorted_rows(
        build_repair_report(compute_edit_script(table(spark, rows)))
    ) == [
        (
            1,
            1,
            0,
            3000,
            0,
            3001,
            12003,
            "K" + "D" * 3000 + "K" * 510 + "I" + "K" * 5488,
        ),
        (2, 0, 0, 1, 0, 2, 7, "KDR"),
    ]


def test_costs_determine_edits_and_must_be_positive(spark):
    turns_df = table(spark, [(1, 0, "user", "One."), (1, 1, "user", "Two.")])
    reports = [
        build_repair_report(compute_edit_script(turns_df, costs))
        for costs in (EditCosts(), EditCosts(insert=1))
    ]
    assert [report.first().audit for report in reports] == ["KR", "KIKI"]
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_empty_input_produces_no_edits(spark):
    edits_df = compute_edit_script(table(spark, []))
    assert (
        build_repair_report(edits_df).isEmpty()
        and apply_edit_script(edits_df).isEmpty()
    )


def test_sample_conversation_repair_shuffles_text_once(spark, data_dir):
    """The turns exchange is reused; the only other shuffle joins the parser's choices back."""
    turns_df = read_table(spark, data_dir, "conversations")
    edits_df = compute_edit_script(turns_df)
    grouped_df = edits_df.groupBy("conv_id").agg(collect_list("text"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        grouped_df.collect()
    final_plan = physical_plan(grouped_df).partition("== Initial Plan ==")[0]
    assert Counter(re.findall(r"\w*Exchange", final_plan)) == {
        "Exchange": 2,
        "ReusedExchange": 1,
    }
    assert (
        collect_sorted_rows(build_repair_report(edits_df))
        == expected_report_and_turns(collect_sorted_rows(turns_df))[0]
    )
