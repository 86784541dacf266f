"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from cardiflow.llm.line_dedup import LineMatchConfig, dedup_lines, drop_repeated_lines
from cardiflow.llm.linking import BLOCK_BYTES
from cardiflow.llm.minhash import Banding
from cardiflow.session import configured
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    shingle_set,
    similarity_components,
    sorted_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("union", [5, 20, 200, 1000])
def test_lsh_banding_has_high_recall_at_threshold(union):
    shingles = np.random.default_rng(0).integers(
        2**32, size=(3000, union), dtype=np.uint32
    )
    banding = Banding.of(LineMatchConfig.n_bands, LineMatchConfig.band_rows)
    left_bands, right_bands = (
        banding.bands((side.ravel(), np.full(len(side), side.shape[1])))
        for side in (shingles, shingles[:, union // 5 :])
    )
    assert (left_bands == right_bands).any(axis=1).mean() > 0.99
    assert len(set(left_bands.ravel())) == left_bands.size


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(0)
    footer = random_text("footer", 40)
    lines = [
        replace_random_words(footer, rng.choice([0, 0, 1, 1, 4, 6]), n)
        for n in range(150)
    ]
    lines += [random_text(n % 70, 25) for n in range(100)]
    lines += [random_text(n, 25).upper() + "!" for n in range(9)]
    rng.shuffle(lines)
    lines_by_position = {(n // 5, n % 5): line for n, line in enumerate(lines)}
    roots = similarity_components(
        {pos: shingle_set(line.lower(), 5) for pos, line in lines_by_position.items()},
        80,
    )

    def build_text(doc_id: int, positions) -> str:
        return "\n".join(
            lines_by_position[pos] for pos in sorted(positions) if pos[0] == doc_id
        )

    docs = make_documents(
        spark, [(n, build_text(n, lines_by_position)) for n in range(52)]
    )
    with configured(spark, {BLOCK_BYTES.setting: str(2**14)}):
        actual = dict(dedup_lines(docs).select("doc_id", "text").collect())
    assert actual == {n: build_text(n, set(roots.values())) for n in range(52)}


def test_handles_edge_case_rows(spark, tight_limits):
    long_text = random_text("long", 50_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        *[(3, "ok\n\n \nOK\r\nnew\n", "ok\n\n \nnew\n", 1)] * 2,
        (4, "  ok\n\nnew", "", 2),
        (None, "ok\nnameless", "nameless", 1),
        (5, long_text, long_text, 0),
        (6, f"{replace_random_words(long_text, 9, 0)}\nend", "end", 1),
        (7, "again\n" * 30_000, "again\n", 29_999),
    ]
    docs = with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    result_df = dedup_lines(docs).select("doc_id", "text", "n_dropped")
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (n, *expected) for n, _, *expected in cases
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(
        deduped_df.select("doc_id", "n_dropped").collect()
    ) == sorted_rows((case[0], "mine") for case in cases if case[0] != 4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert (
        sorted(
            dedup_lines(make_documents(spark, rows)).select("doc_id", "text").collect()
        )
        == rows
    )
