"""Test source targets against iterative reallocation, and the mixed output against its plan."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from cardiflow.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    make_documents,
    random_text,
    sorted_rows,
    with_conflicting_columns,
    words,
)

SOURCE_SIZES = {"Web": 150, "a": 4, "b": 40, "empty": 0, "é": 12, None: 25}


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, n_docs in SOURCE_SIZES.items() for _ in range(n_docs)]
    rows = [
        (n, random_text(n, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "empty"),
        (901, " \n", "a"),
        (None, "\tno id\vhere ", "b"),
        (0, "x", "b"),
    ]
    return (
        rows + edge_cases + rows[:5] * 3 + [(902, random_text("long", 20_000), "Web")]
    )


def reference_mixing_targets(
    sizes: Counter, weights: dict, share: float, max_epochs: int
) -> dict:
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s)
    }
    while active_sources:
        remaining_budget = share * sizes.total() - sum(
            targets[s] for s in sizes if s not in active_sources
        )
        total_weight = sum(weights[source] for source in active_sources)
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in active_sources
        }
        targets |= {
            s: min(allocations[s], max_epochs * sizes[s]) for s in active_sources
        }
        capped_sources = {
            source for source in active_sources if allocations[source] > targets[source]
        }
        active_sources = active_sources - capped_sources if capped_sources else set()
    return targets


@pytest.mark.parametrize(
    ("weights", "share", "max_epochs"),
    [((1, 2, 3), 1.0, 3), ({"Web": 1, "b": 0.5, None: 2}, 0.2, 2), ((1,), 9.0, 2)],
)
def test_plan_meets_each_source_target(spark, weights, share, max_epochs):
    rows = make_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    source_weights = (
        weights
        if isinstance(weights, dict)
        else dict(zip(SOURCE_SIZES, cycle(weights)))
    )
    targets = reference_mixing_targets(sizes, source_weights, share, max_epochs)
    plan = plan_mix(
        with_conflicting_columns(make_documents(spark, rows)),
        weights,
        share,
        max_epochs,
    ).collect()
    assert sorted_rows(row[:3] for row in plan) == sorted_rows(
        (doc_id, source, len(words(text))) for doc_id, text, source in rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_plan_depends_on_seed_but_not_partitioning(spark, request):
    docs = make_documents(spark, make_corpus())
    plan = sorted_rows(plan_mix(docs, (1, 2, 3), 0.3).collect())
    assert sorted_rows(plan_mix(docs, (1, 2, 3), 0.3, seed=1).collect()) != plan
    request.getfixturevalue("tight_limits")
    assert sorted_rows(plan_mix(docs.repartition(7), (1, 2, 3), 0.3).collect()) == plan


def test_mixed_output_matches_plan(spark):
    rows = make_corpus()
    planned_counts = Counter()
    actual_counts = Counter()
    docs = with_conflicting_columns(make_documents(spark, rows))
    for row in plan_mix(docs, (1, 2, 3), 0.3).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    original_words = {(doc_id, source): words(text) for doc_id, text, source in rows}
    for row in mix_sources(docs, (1, 2, 3), 0.3).collect():
        assert words(row.text) == original_words[row.doc_id, row.source][: row.size]
        assert row.key == row._plan == "mine"
        actual_counts[row.doc_id, row.source] += row.size
    assert actual_counts == planned_counts


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(make_documents(spark, []), (1, 2)).isEmpty()
    assert plan_mix(make_documents(spark, [(1, None)]), (1, 2)).collect() == [
        (1, "web", 0, 0, 0.0, 0)
    ]
