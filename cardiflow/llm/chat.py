"""Render conversations for training after applying a minimum-cost repair to their role sequences.

The repair is optimal for conversations of any length. Long conversations are split into parts, and
each part computes a small matrix of transition costs between all pairs of automaton states. The
shortest path through these matrices determines the start and end state of every part.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardiflow.llm.roles import START, STATES, RepairCosts, RepairStep, known_role
from cardiflow.operators.joins import materialize_lookup, broadcast_if_small
from cardiflow.operators.ordering import with_row_numbers
from cardiflow.session import materialize, materialize_and_count

_RENDERED_SCHEMA = """text string, n_turns int, n_messages int, cost double,
    repairs array<struct<turn: bigint, edit: string, role: string>>,
    assistant_spans array<struct<start: int, end: int>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message formatting template. Defaults to ChatML.

    Any `reserved` string inside a turn is escaped with a space after its first character, so that
    the text cannot inject a message boundary.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def content(self, text: str | None) -> str:
        """Return a turn's text with reserved strings escaped."""
        escaped = text or ""
        for marker in self.reserved:
            escaped = escaped.replace(marker, f"{marker[0]} {marker[1:]}")
        return escaped


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1_000,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as one row per conversation and `part`.

    A valid conversation has at most one system message, at its start, and then alternates between
    user and assistant. Turns are merged or relabelled, or empty messages inserted, whichever costs
    least; no text is lost. Ties between equal-cost repairs are broken deterministically.

    A conversation of up to `part_turns` turns has a single part, numbered 0. For a longer one,
    concatenate its parts in order to get the full text. Each row also has `n_turns`, `n_messages`,
    `cost`, the `repairs` applied and `assistant_spans`, the character ranges of the assistant
    turns in its `text`.

    Turns are sorted by number, nulls last, with a deterministic tie-break. Duplicate rows count
    once, null text is treated as empty, null or unknown roles are inferred, and rows with a null
    `conv_id` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    sort_key = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(F.to_json(F.struct("role", "text"))).alias("tie_break"),
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("chat"), sort_key.alias("place"), "role", "text"
    )
    long_chat_counts = (
        keyed_turns.groupBy("chat").count().where(F.col("count") > part_turns)
    )
    long_chats, n_long_chats = materialize_and_count(long_chat_counts.select("chat"))
    long_chats = broadcast_if_small(long_chats, n_long_chats)
    parts = (
        keyed_turns.join(long_chats, "chat", "anti")
        .groupBy("chat", F.lit(0).cast("bigint").alias("part"))
        .agg(_collect_sorted_turns())
        .withColumns({"first": F.lit(START), "last": F.lit(None).cast("string")})
    )
    if n_long_chats:
        parts = parts.unionByName(
            _split_conversations(
                keyed_turns.join(long_chats, "chat", "semi"), costs, part_turns
            )
        )
    rendered = parts.withColumn("rendered", _render_chat_column(template, costs))
    return rendered.select("chat.conv_id", "part", "rendered.*")


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct("place", "role", "text"))).alias("turns")


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its optimal start and end state."""

    @F.arrow_udf("array<array<double>>")
    def compute_transition_costs(role_lists: pa.Array) -> pa.Array:
        matrices = [
            costs.transfers([*map(known_role, roles)])
            for roles in role_lists.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    numbered = with_row_numbers(
        materialize(turns.distinct()), ["chat"], "place", "number"
    )
    part = F.floor((F.col("number") - 1) / part_turns).alias("part")
    parts = materialize(numbered.groupBy("chat", part).agg(_collect_sorted_turns()))
    schema = parts.select(
        "chat", "part", F.lit("").alias("first"), F.lit("").alias("last")
    ).schema
    boundary_states = (
        parts.select(
            "chat", "part", compute_transition_costs("turns.role").alias("transfers")
        )
        .groupBy("chat")
        .applyInArrow(_find_boundary_states, schema.toNullable())
    )
    return parts.join(materialize_lookup(boundary_states), ["chat", "part"])


def _find_boundary_states(parts: pa.Table) -> pa.Table:
    """Find the states at one conversation's part boundaries using the Viterbi algorithm.

    The end state of the final part is unconstrained.
    """
    parts = parts.sort_by("part")
    matrices = parts["transfers"].combine_chunks().flatten().flatten().to_numpy()
    costs = np.where(np.array(STATES) == START, 0.0, np.inf)
    backpointers = []
    for matrix in matrices.reshape(len(parts), len(STATES), len(STATES)):
        path_costs = costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0))
        costs = path_costs.min(axis=0)
    state, start_states = costs.argmin(), []
    for predecessors in reversed(backpointers):
        state = predecessors[state]
        start_states.append(STATES[state])
    start_states.reverse()
    end_states = pa.array([*start_states[1:], None], pa.string())
    return pa.table(
        {
            "chat": parts["chat"],
            "part": parts["part"],
            "first": start_states,
            "last": end_states,
        }
    )


def _render_chat_column(template: ChatTemplate, costs: RepairCosts) -> Column:
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def render(
        parts: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        repair = cache(costs.repair)
        rendered = []
        for part, start_state, end_state in zip(
            parts, start_states.to_pylist(), end_states.to_pylist(), strict=True
        ):
            turns = part.as_py()
            cost, steps = repair(
                tuple(known_role(turn["role"]) for turn in turns),
                start_state,
                end_state,
            )
            text, spans = _render_messages(
                template, turns, steps, is_open=start_state != START
            )
            text += template.closing if end_state is None else ""
            n_messages = sum(
                (not step.merged) + (step.inserted is not None) for step in steps
            )
            rendered.append(
                (text, len(turns), n_messages, cost, _list_repairs(turns, steps), spans)
            )
        return pa.array(rendered, arrow_type)

    return render("turns", "first", "last")


def _render_messages(
    template: ChatTemplate,
    turns: Sequence[dict],
    steps: Sequence[RepairStep],
    is_open: bool,
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered text, with its last message left unclosed, and the assistant spans."""
    fragments, spans, length = [], [], 0
    for turn, step in zip(turns, steps, strict=True):
        prefix = template.joint
        if not step.merged:
            openings = [
                template.opening.format(role=r) for r in (step.inserted, step.role) if r
            ]
            prefix = template.closing * is_open + template.closing.join(openings)
        content = template.content(turn["text"])
        fragments += [prefix, content]
        length = length + len(prefix) + len(content)
        is_open = True
        if step.role == "assistant":
            spans.append((length - len(content), length))
    return "".join(fragments), spans


def _list_repairs(
    turns: Sequence[dict], steps: Sequence[RepairStep]
) -> list[tuple[int | None, str, str]]:
    edits = []
    for turn, step in zip(turns, steps, strict=True):
        turn_number = turn["place"]["turn"]
        if step.inserted:
            edits.append((turn_number, "insert", step.inserted))
        if step.role != known_role(turn["role"]):
            edits.append((turn_number, "relabel", step.role))
        if step.merged:
            edits.append((turn_number, "merge", step.role))
    return edits
