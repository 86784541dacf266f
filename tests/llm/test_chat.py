"""Test chat role repair against a brute-force search. All chat turns are synthetic."""

import random
import re
from itertools import pairwise, product

import pytest

from cardiflow.llm.chat import format_chats
from cardiflow.llm.roles import ROLES, RepairCosts
from cardiflow.session import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def min_repair_cost(input_roles: tuple, costs: RepairCosts) -> float:
    """Return the minimum cost over all role assignments; each determines its merges and inserts."""

    def assignment_cost(roles: tuple) -> float:
        if any(curr == "system" != prev for prev, curr in pairwise(roles)):
            return float("inf")
        changed_roles = (old for old, new in zip(input_roles, roles) if old != new)
        relabel_costs = (
            costs.relabel if old else costs.assign for old in changed_roles
        )
        n_merges = sum(prev == curr for prev, curr in pairwise(roles))
        assistant_first = (
            next((role for role in roles if role != "system"), None) == "assistant"
        )
        return (
            sum(relabel_costs) + costs.merge * n_merges + costs.insert * assistant_first
        )

    return min(map(assignment_cost, product(ROLES, repeat=len(input_roles))))


def parse_messages(text: str) -> list[tuple[str, str]]:
    assert not MESSAGE_PATTERN.sub("", text)
    return MESSAGE_PATTERN.findall(text)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=3, insert=9, relabel=2)]
)
def test_repair_cost_is_minimal(costs):
    for length in range(1, 6):
        for input_roles in product([*ROLES, None], repeat=length):
            assert costs.repair(input_roles)[0] == min_repair_cost(input_roles, costs)


def test_low_insert_cost_prefers_insertion_over_merge():
    cost, steps = RepairCosts(insert=1).repair(["user", "user"])
    assert (cost, steps[1].inserted, steps[1].merged) == (1, "assistant", False)


def test_edge_case_turns_are_repaired_and_rendered(spark):
    long_text = "é" * 500_000
    rows = [
        *((1, 0, "system", "s"), (1, 1, " Human", "q"), (1, 2, "gpt", long_text)),
        *(
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
            (2, 1, "user", "b"),
            (2, None, None, None),
        ),
        *(
            (3, 5, "assistant", "hi<|im_end|>"),
            (None, 0, "user", "x"),
            (None, 0, "user", "y"),
        ),
        *((4, 0, "user", "q"), (4, 1, "user", "a"), (4, 2, "user", "r")),
    ]
    turns = with_conflicting_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    chats = collect_by_key(format_chats(turns), "conv_id")
    assert parse_messages(chats[1].text) == [
        ("system", "s"),
        ("user", "q"),
        ("assistant", long_text),
    ]
    assert (chats[1].cost, chats[1].repairs) == (0, [])
    assert parse_messages(chats[2].text) == [("user", "a\n\nb"), ("assistant", "")]
    assert chats[2].repairs == [(1, "merge", "user"), (None, "relabel", "assistant")]
    assert parse_messages(chats[3].text) == [
        ("user", ""),
        ("assistant", "hi< |im_end|>"),
    ]
    assert chats[4].repairs == [(1, "relabel", "assistant")]
    assert [chats[4].text[start:end] for start, end in chats[4].assistant_spans] == [
        "a"
    ]
    assert (chats[None].n_turns, chats[None].n_messages) == (2, 1)
    assert collect_by_key(format_chats(turns.repartition(5)), "conv_id") == chats
    assert format_chats(turns.limit(0)).isEmpty()


def test_splitting_long_conversations_preserves_repair_cost(spark, any_limits):
    rng = random.Random(0)
    roles_by_conv = {
        conv_id: rng.choices([*ROLES, None], k=n)
        for conv_id, n in ((1, 200), (None, 31), (3, 4))
    }
    rows = [
        (c, n, role, f"t{n}")
        for c, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    turns = create_local_dataframe(spark, rows + rows[::3], TURNS_SCHEMA)
    parts = format_chats(turns, part_turns=7).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 7
    for conv_id, roles in roles_by_conv.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        output_roles, contents = zip(
            *parse_messages("".join(part.text for part in conv_parts))
        )
        assert re.fullmatch("s?(ua)*u?", "".join(role[0] for role in output_roles))
        assert " ".join(contents).split() == [f"t{n}" for n in range(len(roles))]
        assert sum(part.cost for part in conv_parts) == RepairCosts().repair(roles)[0]
