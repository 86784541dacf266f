"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from cardiflow.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cardiflow.llm.linking import BLOCK_BYTES
from cardiflow.session import configured
from tests.llm.support import (
    make_documents,
    replace_random_words,
    is_similar,
    random_text,
    shingle_set,
    similarity_components,
    sorted_rows,
    with_conflicting_columns,
    words,
)


def make_corpus() -> list[str]:
    """Build near-threshold variants, chained edits, overlapping texts, short texts and duplicates."""
    rng = random.Random(0)
    base = random_text("base", 150)
    edit_chain = [random_text("chain", 120)]
    variants = [replace_random_words(base, rng.randint(1, 4), n) for n in range(120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    overlapping = [
        f"{random_text('passage', 80)} {random_text(n, rng.randint(3, 30))}"
        for n in range(60)
    ]
    short_texts = [
        " ".join(rng.choices("abA", k=rng.randint(1, 9))) for _ in range(100)
    ]
    texts = (
        variants
        + edit_chain
        + overlapping
        + short_texts
        + [random_text("copy", 30)] * 100
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "combine_from", "block_bytes"),
    [(4, 85, (16, 1024), 2**20), (5, 80, (2, 8), 2**13)],
)
def test_components_match_brute_force(spark, width, percent, combine_from, block_bytes):
    texts = make_corpus()
    shingles = {n: shingle_set(words(text), width) for n, text in enumerate(texts)}
    roots = similarity_components(shingles, percent)
    sizes = Counter(roots.values())
    docs = make_documents(spark, enumerate(texts))
    with configured(spark, {BLOCK_BYTES.setting: str(block_bytes)}):
        result_df = find_near_duplicate_groups(docs, width, percent, combine_from)
        rows = result_df.select(
            "doc_id", "n_shingles", "component_id", "component_size"
        ).collect()
    assert sorted(rows) == [
        (n, len(shingles[n]), root, sizes[root]) for n, root in roots.items()
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 2**14])
def test_link_counts_match_brute_force(spark, block_bytes):
    rows = list(enumerate(make_corpus()))
    rows += [
        rows[0],
        (None, rows[1][1]),
        (2, "the same id"),
        (900, ""),
        *[(901, None)] * 2,
    ]
    shingles = {text: shingle_set(words(text), 5) for _, text in rows}
    expected = [
        (
            doc_id,
            text,
            max(
                sum(
                    is_similar(shingles[text], shingles[other], 80) for _, other in rows
                )
                - 1,
                0,
            ),
        )
        for doc_id, text in rows
    ]
    with configured(spark, {BLOCK_BYTES.setting: str(block_bytes)}):
        result_df = count_links(with_conflicting_columns(make_documents(spark, rows)))
    assert sorted_rows(
        result_df.select("doc_id", "text", "n_links").collect()
    ) == sorted_rows(expected)


def test_handles_edge_case_rows(spark, tight_limits):
    long_text = random_text("long", 60_000)
    expected = [
        *((1, None, 1), (2, None, 2), (3, " \n", 3), (4, "", 4), (4, "", 4)),
        *(
            (5, "Two  words", 5),
            (5, "Two  words", 5),
            (6, "two\twords", 5),
            (None, "TWO words", 5),
        ),
        *(
            (6, "another text", 6),
            (None, "nameless", None),
            (7, "Ärger", 7),
            (8, "ärger", 8),
        ),
        *(
            (9, long_text, 9),
            (10, replace_random_words(long_text, 50, 0), 9),
            (11, f"{long_text} {random_text(1, 20_000)}", 11),
        ),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [row[:2] for row in expected])
    )
    result_df = find_near_duplicate_groups(docs).select(
        "doc_id", "text", "component_id"
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*range(1, 10), 11, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert count_links(make_documents(spark, [])).isEmpty()
