"""Apply minimum-cost role repairs to conversations and render them as training text.

Turns are processed one block at a time to bound task memory. Multi-block conversations still get a
globally optimal repair: each block is summarised by its transition cost for every state pair, the
minimum-cost path through the summaries determines the boundary states, and each block is then
repaired independently. If the number of summaries exceeds the block size, they are summarised
recursively, so the same memory bound applies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbasket.llm.expressions import text_or_empty
from reelbasket.llm.prefix_sums import with_exclusive_prefix_sum
from reelbasket.llm.turn_repair import (
    START_STATE,
    TransitionCosts,
    RepairStep,
    TurnRules,
)
from reelbasket.llm.workers import Batches, map_batches
from reelbasket.runtime.staging import StagedFrame, stage_table

_BLOCK_KEY_SCHEMA = "conversation struct<conv_id: long>, part long"
_SUMMARY_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, costs array<struct<before: string, after: string, cost: double>>"
_COUNT_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted")
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "ends_mid_turn": pa.bool_(),
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"role": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "cost": pa.float64(),
    }
)
_COSTS_TYPE = pa.list_(
    pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.float64()})
)
_BLOCKS_PER_BATCH = 500


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. ``joiner`` separates merged messages.

    Any ``reserved`` marker in a message is escaped by inserting a space after its first character,
    so message content cannot inject a turn.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def disarm(self, text: str) -> str:
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns one row per ``part`` of up to ``block_turns`` turns. Concatenating the ``text`` of all
    ``n_parts`` parts in order gives the full conversation. Each part closes its last turn unless
    the next part continues it, in which case ``ends_mid_turn`` is true. ``spans`` contains the
    ``role``, ``start`` and ``end`` of each input message, for loss masking. The remaining columns
    are the turn and repair counts and the repair ``cost``.

    Turns are ordered by number (nulls last), then by role and text hash. Duplicate rows are
    separate turns, null text is treated as empty, and null or unknown roles are assigned the
    lowest-cost role. Rows with a null id form one conversation. Cost ties are broken by the
    automaton's state order. Long texts are never truncated, and invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    role = F.make_valid_utf8("role").alias("role")
    tiebreak = F.xxhash64("text").alias("text_hash")
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, tiebreak)
    keyed_turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        sort_key.alias("order"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    turn_counts = keyed_turns.groupBy("conversation").count()
    long_convs = stage_table(turn_counts.filter(F.col("count") > block_turns))
    short_conv_turns = keyed_turns.join(long_convs.lookup, "conversation", "left_anti")
    blocks = _with_default_boundary_states(
        _blocks(short_conv_turns.withColumn("part", F.lit(0).cast("long")))
    )
    blocks = blocks.withColumns({"n_parts": F.lit(1), "ends_mid_turn": F.lit(False)})
    if long_convs.rows:
        long_conv_turns = keyed_turns.join(
            long_convs.lookup, "conversation", "left_semi"
        )
        n_parts = F.ceil(F.col("count") / block_turns).alias("n_parts")
        part_counts = long_convs.lookup.select("conversation", n_parts)
        chained_blocks = _build_chained_blocks(long_conv_turns, rules, block_turns)
        blocks = blocks.unionByName(chained_blocks.join(part_counts, "conversation"))
    return map_batches(
        blocks, partial(_render_blocks, rules, template), _RENDERED_SCHEMA
    )


def _blocks(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct("order", "text")))
    return (
        turns.groupBy("conversation", "part")
        .agg(sorted_turns.alias("turns"))
        .selectExpr(
            "conversation", "part", "turns.order.role AS roles", "turns.text AS texts"
        )
    )


def _with_default_boundary_states(blocks: DataFrame) -> DataFrame:
    """Add boundary states for whole conversations: the start state and any valid end state."""
    return blocks.withColumns(
        {"before": F.lit(START_STATE), "after": F.lit(None).cast("string")}
    )


def _build_chained_blocks(
    turns: DataFrame, rules: TurnRules, block_turns: int
) -> DataFrame:
    """Split long conversations into blocks with ``before`` and ``after`` boundary states."""
    staged_turns = stage_table(
        turns.withColumns({"n": F.lit(1), "row": F.monotonically_increasing_id()})
    )
    indexed_turns = with_exclusive_prefix_sum(
        staged_turns.frame, "n", ["order", "row"], "position", ["conversation"]
    )
    part = F.expr(f"position div {block_turns}")
    blocks = stage_table(_blocks(indexed_turns.withColumn("part", part))).frame
    summaries = map_batches(
        blocks.drop("texts"), partial(_summarise_blocks, rules), _SUMMARY_SCHEMA
    )
    boundaries = _compute_boundary_states(
        summaries, rules, run_length=max(2, block_turns)
    )
    blocks_with_states = blocks.join(boundaries.lookup, ["conversation", "part"])
    continuations = map_batches(
        blocks_with_states.drop("texts"),
        partial(_find_continuation_blocks, rules),
        _BLOCK_KEY_SCHEMA,
    )
    mid_turn_flags = continuations.selectExpr(
        "conversation", "part - 1 AS part", "true AS ends_mid_turn"
    )
    flagged_blocks = blocks_with_states.join(
        stage_table(mid_turn_flags).lookup, ["conversation", "part"], "left"
    )
    return flagged_blocks.fillna({"ends_mid_turn": False})


def _find_continuation_blocks(rules: TurnRules, batches: Batches) -> Batches:
    """Yield the keys of blocks whose first turn merges into the previous block's last turn."""
    for batch in batches:
        blocks = zip(batch["roles"], batch["before"], batch["after"])
        is_continuation = [
            rules.repair(*(value.as_py() for value in block))[0].merged
            for block in blocks
        ]
        yield batch.select(["conversation", "part"]).filter(
            pa.array(is_continuation, pa.bool_())
        )


def _compute_boundary_states(
    summaries: DataFrame, rules: TurnRules, run_length: int
) -> StagedFrame:
    """Compute each part's ``before`` and ``after`` states along the minimum-cost path.

    Parts are grouped into runs of ``run_length``, whose boundary states are computed recursively.
    """
    ordered_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))["costs"]
    runs = stage_table(
        summaries.groupBy("conversation", F.expr(f"part div {run_length}").alias("run"))
        .agg(ordered_costs.alias("stages"))
        .withColumnRenamed("run", "part"),
        last_run=F.max("part"),
    )
    if runs.metrics["last_run"]:
        run_summaries = map_batches(
            runs.frame, partial(_summarise_runs, rules), _SUMMARY_SCHEMA
        )
        run_boundaries = _compute_boundary_states(run_summaries, rules, run_length)
        runs_with_states = runs.frame.join(
            run_boundaries.lookup, ["conversation", "part"]
        )
    else:
        runs_with_states = _with_default_boundary_states(runs.frame)
    choose_boundaries = partial(_choose_boundaries, rules, run_length)
    return stage_table(
        map_batches(
            runs_with_states,
            choose_boundaries,
            f"{_BLOCK_KEY_SCHEMA}, before string, after string",
        )
    )


def _summarise_blocks(rules: TurnRules, batches: Batches) -> Batches:
    for batch in batches:
        yield _build_summary_batch(
            batch, (rules.crossing_costs(roles.as_py()) for roles in batch["roles"])
        )


def _summarise_runs(rules: TurnRules, batches: Batches) -> Batches:
    for batch in batches:
        yield _build_summary_batch(
            batch,
            (rules.chained_costs(_parse_stage_costs(run)) for run in batch["stages"]),
        )


def _build_summary_batch(
    batch: pa.RecordBatch, cost_maps: Iterable[TransitionCosts]
) -> pa.RecordBatch:
    costs = [
        [(*transition, cost) for transition, cost in cost_map.items()]
        for cost_map in cost_maps
    ]
    return batch.select(["conversation", "part"]).append_column(
        "costs", pa.array(costs, _COSTS_TYPE)
    )


def _parse_stage_costs(run: pa.ListScalar) -> list[TransitionCosts]:
    return [
        {(t["before"], t["after"]): t["cost"] for t in transitions}
        for transitions in run.as_py()
    ]


def _choose_boundaries(rules: TurnRules, run_length: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_index, run in enumerate(
            batch.select(["part", "before", "after"]).to_pylist()
        ):
            stage_costs = _parse_stage_costs(batch["stages"][row_index])
            first_part = run["part"] * run_length
            *states, _ = rules.cheapest_states(stage_costs, run["before"], run["after"])
            yield pa.record_batch(
                {
                    "conversation": pa.repeat(
                        batch["conversation"][row_index], len(states)
                    ),
                    "part": range(first_part, first_part + len(states)),
                    "before": states,
                    "after": pa.array([*states[1:], run["after"]], pa.string()),
                }
            )


def _render_blocks(
    rules: TurnRules, template: ChatTemplate, batches: Batches
) -> Batches:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BLOCKS_PER_BATCH):
            blocks = batch.slice(offset, _BLOCKS_PER_BATCH).to_pylist()
            rendered = [_render_block(rules, template, block) for block in blocks]
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA)


def _render_block(rules: TurnRules, template: ChatTemplate, block: dict) -> dict:
    steps = rules.repair(block["roles"], block["before"], block["after"])
    is_last = block["after"] is None
    closing_roles = rules.closing_turns(steps[-1].role) if is_last else ()

    segments, spans, offset = [], [], 0
    for segment, role in _iter_rendered_segments(
        template, steps, block["texts"], closing_roles, steps[0].merged
    ):
        if role:
            spans.append((role, offset, offset + len(segment)))
        segments.append(segment)
        offset += len(segment)
    return {
        "conv_id": block["conversation"]["conv_id"],
        **{name: block[name] for name in ("part", "n_parts", "ends_mid_turn")},
        "text": "".join(segments)
        + ("" if block["ends_mid_turn"] else template.closing),
        "spans": spans,
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(step.relabelled for step in steps),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "cost": sum(step.cost for step in steps)
        + rules.insert_cost * len(closing_roles),
    }


def _iter_rendered_segments(
    template: ChatTemplate,
    steps: Sequence[RepairStep],
    texts: Sequence[str],
    closing_roles: Sequence[str],
    in_turn: bool,
) -> Iterator[tuple[str, str | None]]:
    """Yield ``(segment, role)`` pairs, with a role of ``None`` for template markup.

    The last turn is left open so that the next block can continue it.
    """

    def start_turn(role: str) -> tuple[str, None]:
        nonlocal in_turn
        closing_markup, in_turn = template.closing if in_turn else "", True
        return closing_markup + template.opening.format(role=role), None

    for step, text in zip(steps, texts):
        yield from map(start_turn, step.inserted)
        yield (template.joiner, None) if step.merged else start_turn(step.role)
        yield template.disarm(text), step.role
    yield from map(start_turn, closing_roles)
