"""Repair conversations so that each is an optional system turn followed by complete exchanges.

Spark computes each turn's position and fault and applies the edits. The parser receives only one
symbol per turn. Short conversations are shuffled once. Long conversations are split into segments
across the cluster: each segment is parsed from every possible top-of-stack state and the results
are merged in a tree, so no task holds more than one segment's worth of a conversation. Both plans
produce the same edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    expr,
    floor,
    get,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kpiwatch.functions.columns import as_map, alias_columns
from kpiwatch.llm import role_grammar as grammar
from kpiwatch.llm.role_grammar import DELETE, INSERT, KEEP, NEW_ROLES, REROLE, EditCosts
from kpiwatch.operators.layout import Layout, MultiTaskLayout, SingleTaskLayout
from kpiwatch.runtime import broadcast_if_small, materialize, transient_tables

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_KEY = ("conv_id",)
_ORDER = ("turn", "role", "text")
_PARSE_CACHE_SIZE = 4096
_AUDIT_BATCH_TURNS = 4096


def compute_edit_script(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 256
) -> DataFrame:
    """Compute the minimum-cost edit script for each conversation, with one row per edit.

    The input columns are ``conv_id, turn, role, text``. Roles are identified by their first letter,
    and cost ties go to the lexicographically smallest script. Edit order is given by ``position``
    (the 1-based turn position) and then ``step``. The other output columns are:

    - ``edit`` is K (keep), R (reassign role), D (delete) or I (insert an empty turn).
    - ``role``, ``text`` and ``cost`` describe the edit. ``turn`` is null for an insertion.
    - ``fault`` is the first match among blank, duplicate (same role and text as an earlier turn)
      and truncated (no trailing ``.``, ``!`` or ``?``). Blanks and duplicates are always deleted.
    - ``illegal`` flags an invalid role transition in the input.
    - ``gaps`` counts the turn numbers missing immediately before this turn.
    - ``in_segments`` flags a conversation that was split across tasks. Once these are filtered
      out, the rest can be grouped by ``conv_id`` without another shuffle.

    Turns are sorted by number (nulls first), role and text, so a repeated row is a duplicate. Null
    roles and texts are treated as empty, and texts are compared in full regardless of length. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    string_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _ORDER[1:]
    ]
    rows = turns.select("conv_id", col("turn").cast("long"), *string_cols)
    turn_counts = rows.groupBy(col("conv_id").alias("long_id")).count()
    in_segments = (col("count") > segment_turns) | isnull("long_id")
    long_ids = broadcast_if_small(turn_counts.where(in_segments).drop("count"))
    if long_ids.isEmpty():
        return _with_segmented_flag(
            _explode_edits(_parse_whole(rows, costs), costs), in_segments=False
        )

    is_long = col("conv_id").eqNullSafe(col("long_id"))
    with transient_tables(turns.sparkSession) as keep:
        long_df = _with_wrapped_id(rows.join(long_ids, is_long, "semi"))
        long_df = _explode_edits(
            _parse_in_segments(long_df, costs, segment_turns), costs
        )
        long_df = keep(_with_unwrapped_id(long_df))
    short_df = _explode_edits(
        _parse_whole(rows.join(long_ids, is_long, "anti"), costs), costs
    )
    return _with_segmented_flag(short_df, in_segments=False).union(
        _with_segmented_flag(long_df, in_segments=True)
    )


def apply_edit_script(edits: DataFrame) -> DataFrame:
    """Apply the edits from ``compute_edit_script``.

    Returns ``conv_id, turn, role, text``, with turns renumbered from 0.
    """

    def with_row_number(df: DataFrame, layout: Layout) -> DataFrame:
        return layout.running(df, ["position", "step"], {"place": lit(1)})

    retained = edits.where(col("edit") != DELETE)
    turns = with_row_number(retained.where("not in_segments"), SingleTaskLayout(_KEY))
    long_df = retained.where("in_segments")
    if not long_df.isEmpty():
        turns = turns.union(
            _with_unwrapped_id(
                with_row_number(_with_wrapped_id(long_df), MultiTaskLayout(_KEY))
            )
        )
    return turns.select("conv_id", (col("place") - 1).alias("turn"), "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarise the output of ``compute_edit_script`` per conversation.

    Reports fault counts, total cost and the edit sequence (``audit``).
    """
    metrics = {
        "gaps": try_sum("gaps"),
        **{fault: count_if(col("fault") == fault) for fault in FAULTS},
        "illegal": count_if("illegal"),
        "cost": F.sum("cost"),
    }
    batch_id = floor(col("position") / _AUDIT_BATCH_TURNS).alias("part")
    partial_aggs = metrics | {"audit": _concat_in_order("position", "step", "edit")}
    final_aggs = {name: try_sum(name) for name in metrics} | {
        "audit": _concat_in_order("part", "audit")
    }
    partials = edits.groupBy("conv_id", batch_id).agg(*alias_columns(partial_aggs))
    return partials.groupBy("conv_id").agg(*alias_columns(final_aggs))


def _parse_whole(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each turn's ``choice`` for conversations with a non-null id and bounded length.

    Only the symbols pass through the parser UDF, so the turns stay partitioned by conversation.
    """

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse = lru_cache(_PARSE_CACHE_SIZE)(partial(grammar.crossings, costs=costs))
        for batch in batches:
            choices = [parse(symbols)[0].choices for symbols in batch.to_pylist()]
            yield pa.array(choices, pa.list_(pa.string()))

    turns = _diagnose_turns(df, SingleTaskLayout(_KEY), _ORDER)
    sequences = turns.groupBy(*_KEY).agg(
        _concat_in_order("position", "symbol").alias("symbols")
    )
    parsed = sequences.select(
        *_KEY, arrow_udf(parse_batches, "array<string>")("symbols").alias("choices")
    )
    new_columns = {
        "before": lag(_neighbour_struct()).over(
            Window.partitionBy(*_KEY).orderBy("position")
        ),
        "choice": element_at("choices", col("position").cast("int")),
    }
    return turns.join(parsed, "conv_id").withColumns(new_columns)


def _parse_in_segments(df: DataFrame, costs: EditCosts, segment_size: int) -> DataFrame:
    """Add each turn's ``choice`` for conversations of any length."""
    # A unique row id lets even identical rows be distributed across tasks.
    numbered = materialize(df.withColumn("copy", monotonically_increasing_id()))
    turns = materialize(
        _diagnose_turns(numbered, MultiTaskLayout(_KEY), (*_ORDER, "copy"))
    )
    turn_index = col("position") - 1
    symbols = turns.select(
        "conv_id", turn_index.alias("place"), col("symbol").alias("part")
    )
    parse_udf = _make_transitions_udf(
        lambda parts: grammar.crossings("".join(parts), costs), "string"
    )
    choices = _find_best_choices(symbols, parse_udf, segment_size).withColumn(
        "position", col("place") + 1
    )
    next_position = (col("position") + 1).alias("position")
    prev_turns = turns.select(
        "conv_id", next_position, _neighbour_struct().alias("before")
    )
    return turns.join(choices, [*_KEY, "position"]).join(
        prev_turns, [*_KEY, "position"], "left"
    )


def _find_best_choices(
    parts: DataFrame, transitions_udf: Callable[[str], Column], segment_size: int
) -> DataFrame:
    """Return ``conv_id, place, choice`` along each conversation's minimum-cost path.

    Groups ``parts`` into segments. If any conversation has several segments, recurses with those
    segments as the parts, and the parent level selects which transition each segment takes.
    """
    sorted_parts = sort_array(collect_list(struct("place", "part")))["part"]
    segments = parts.groupBy(
        "conv_id", expr(f"place div {segment_size}").alias("segment")
    )
    segments = segments.agg(sorted_parts.alias("ways")).withColumn(
        "ways", transitions_udf("ways")
    )
    segments = materialize(segments.withColumnRenamed("segment", "place"))
    if segments.where("place > 0").isEmpty():
        resolved = segments.withColumn("choice", lit(0))
    else:
        transitions = transform(
            "ways", lambda t: array(t["entry"], t["exit"], t["cost"])
        )
        parent_parts = segments.select("conv_id", "place", transitions.alias("part"))
        chain_udf = _make_transitions_udf(grammar.chained, "int")
        resolved = segments.join(
            _find_best_choices(parent_parts, chain_udf, segment_size),
            ["conv_id", "place"],
        )
    part_choices = posexplode(get("ways", "choice")["choices"]).alias(
        "offset", "choice"
    )
    part_index = (col("place") * segment_size + col("offset")).alias("place")
    return resolved.select("conv_id", "place", part_choices).select(
        "conv_id", part_index, "choice"
    )


def _make_transitions_udf(
    find_transitions: Callable[[list], list], choice_type: str
) -> Callable[[str], Column]:
    fields = f"entry: int, exit: int, cost: long, choices: array<{choice_type}>"
    return_type = DataType.fromDDL(f"array<struct<{fields}>>")
    arrow_type = to_arrow_type(return_type)
    return arrow_udf(
        lambda parts: pa.array(map(find_transitions, parts.to_pylist()), arrow_type),
        return_type,
    )


def _diagnose_turns(
    df: DataFrame, layout: Layout, order_by: tuple[str, ...]
) -> DataFrame:
    """Annotate each turn with its ``position``, ``fault`` and grammar ``symbol``."""
    numbered = layout.running(df, order_by, {"position": lit(1)})
    numbered = layout.totals(numbered, {"last": F.max("position")})
    hashed = numbered.withColumn("digest", sha2("text", 256))
    turns = layout.within("role", "digest").totals(hashed, {"first": F.min("position")})

    text = col("text")
    position = col("position")
    initial = substring("role", 1, 1)
    fault = (
        when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(position > col("first"), DUPLICATE)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED)
    )
    role_code = when(initial.isin("s", *NEW_ROLES), initial).otherwise(grammar.OTHER)
    role_code = when(isnull("fault"), role_code).when(
        col("fault") == TRUNCATED, upper(role_code)
    )
    begin = when(position == 1, grammar.BEGIN)
    end = when(position == col("last"), grammar.END)
    symbol = concat_ws("", begin, role_code.otherwise(grammar.DOOMED), end).alias(
        "symbol"
    )
    return turns.withColumn("fault", fault).select(
        *_KEY, *_ORDER, "position", "fault", symbol
    )


def _concat_in_order(*sort_keys_and_value: str) -> Column:
    sorted_structs = sort_array(collect_list(struct(*sort_keys_and_value)))
    return array_join(sorted_structs[sort_keys_and_value[-1]], "")


def _neighbour_struct() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _explode_edits(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each turn's ``choice`` into one row per edit."""
    steps = posexplode(regexp_extract_all("choice", lit(".."), 0)).alias(
        "step", "letters"
    )
    edit = substring("letters", 1, 1)
    initial = substring("letters", 2, 1)
    new_role = as_map({code: lit(role) for code, role in NEW_ROLES.items()})[initial]
    cost_by_edit = {
        KEEP: 0,
        REROLE: costs.rerole,
        DELETE: costs.delete,
        INSERT: costs.insert,
    }
    edit_cost = as_map(
        {code: lit(edit_cost) for code, edit_cost in cost_by_edit.items()}
    )[edit]
    keeps_truncated = edit.isin(KEEP, REROLE) & col("fault").eqNullSafe(TRUNCATED)
    is_original = edit != INSERT
    role_pair = concat("before.initial", substring("role", 1, 1))
    n_missing = try_subtract("turn", "before.turn") - 1
    columns = {
        "edit": edit,
        "turn": when(is_original, col("turn")),
        "role": when(edit.isin(REROLE, INSERT), new_role).otherwise(col("role")),
        "text": when(is_original, col("text")).otherwise(""),
        "cost": (edit_cost + keeps_truncated.cast("int") * costs.truncated).cast(
            "long"
        ),
        "fault": when(is_original, col("fault")),
        "illegal": is_original & (~role_pair.isin("su", "ua", "au")).eqNullSafe(True),
        "gaps": when(is_original & (n_missing > 0), n_missing).otherwise(0),
    }
    return turns.select("*", steps).select(
        "conv_id", "position", "step", *alias_columns(columns)
    )


def _with_segmented_flag(edits: DataFrame, in_segments: bool) -> DataFrame:
    """Add ``in_segments`` as a literal, so filtering on it prunes the other union branch."""
    return edits.withColumn("in_segments", lit(in_segments))


def _with_wrapped_id(df: DataFrame) -> DataFrame:
    """Wrap ``conv_id`` in a struct to make it a null-safe join key."""
    return df.withColumn("conv_id", struct("conv_id"))


def _with_unwrapped_id(df: DataFrame) -> DataFrame:
    return df.withColumn("conv_id", col("conv_id.conv_id"))
