"""Test containment search against a brute-force comparison of benchmark items and documents."""

import random

import pytest

from cardiflow.llm.decontamination import drop_leaks, find_leaks
from cardiflow.session import create_local_dataframe
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    shingle_set,
    sorted_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("passage", [13, 1_000])
def test_leaks_match_brute_force_near_threshold(spark, any_limits, passage):
    rng = random.Random(0)
    boilerplate = random_text("stock", 9)
    items = [
        f"{boilerplate} {random_text(n, rng.choice([3, 5, 20, 50, 300]))}"
        for n in range(30)
    ]

    def make_excerpt(seed: int) -> str:
        item_words = rng.choice(items).split()
        return replace_random_words(
            " ".join(item_words[: round(len(item_words) * rng.uniform(0.7, 1.1))]),
            seed % 3,
            seed,
        )

    texts = [
        f"{random_text(-n, 40)} {make_excerpt(n)} {boilerplate} {make_excerpt(n + 1)}"
        for n in range(1, 200)
    ]
    benchmark = create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    results = find_leaks(
        make_documents(spark, enumerate(texts)), benchmark, passage=passage
    ).collect()
    item_shingles = [shingle_set(item.split(), 5) for item in items]
    assert len(results) == len(texts) > sum(row.contaminated for row in results) > 50
    for row in results:
        doc_shingles = shingle_set(row.text.split(), 5)
        containment = {
            n: len(shingles & doc_shingles) / len(shingles)
            for n, shingles in enumerate(item_shingles)
        }
        passage_matches = {
            n
            for n, shingles in enumerate(item_shingles)
            if len(shingles & doc_shingles) >= passage - 4
        }
        assert row.item_ids == [
            n
            for n, score in containment.items()
            if score >= 0.8 or n in passage_matches
        ]
        assert row.containment == pytest.approx(
            max(map(containment.get, row.item_ids), default=0)
        )


def test_flags_thirteen_word_passages_at_any_offset_but_not_twelve(spark):
    item_words = random_text("item", 300).split()
    excerpts = [
        " ".join(item_words[start : start + n])
        for n in (13, 12)
        for start in range(288)
    ]
    docs = make_documents(
        spark,
        [
            (n, f"{random_text(n, n % 3)} {excerpt}")
            for n, excerpt in enumerate(excerpts)
        ],
    )
    result_df = find_leaks(
        docs, create_local_dataframe(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    leaks = {
        row.doc_id: row.containment
        for row in result_df.filter("contaminated").collect()
    }
    assert leaks == pytest.approx(dict.fromkeys(range(288), 9 / 296))


def test_items_shorter_than_a_shingle_are_found_inside_longer_texts(spark):
    items = [
        *(random_text(("item", n), n) for n in range(1, 7)),
        "水は何度で沸騰しますか",
    ]
    templates = [
        "{}",
        "{} and so on",
        "it says: {}",
        f"{random_text(1, 30)} {{}} {random_text(2, 30)}",
    ]
    cases = [
        (template.format(item), [n])
        for n, item in enumerate(items)
        for template in templates
    ]
    cases += [
        (items[1].replace(" ", " not "), []),
        (f"{items[0]}s", []),
        (items[3][7:], []),
    ]
    docs = make_documents(spark, enumerate(text for text, _ in cases))
    result_df = find_leaks(
        docs, create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert sorted_rows(result_df.select("text", "item_ids").collect()) == sorted_rows(
        cases
    )


def test_handles_edge_case_rows(spark):
    question = random_text("question", 12)
    null_id_text = random_text("nameless", 12)
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (4, "Yes, sir"),
        (None, null_id_text),
    ]
    cases = [
        *((1, None, None), (2, "", None), (3, "?!", None), (4, "yes sir", [4])),
        *[(5, f'"{question.upper().replace(" ", ", ")}"', [1])] * 2,
        *(
            (6, "well yes sir I do think so", [4]),
            (7, null_id_text, []),
            (None, question, [1]),
        ),
        *(
            (8, f"{random_text(0, 200_000)} {question}", [1]),
            (8, "same id but clean", None),
        ),
    ]
    docs = with_conflicting_columns(make_documents(spark, [case[:2] for case in cases]))
    benchmark = with_conflicting_columns(
        create_local_dataframe(spark, items, ITEMS_SCHEMA)
    )
    result_df = find_leaks(docs, benchmark).select("doc_id", "contaminated", "item_ids")
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (doc_id, ids is not None, ids or []) for doc_id, _, ids in cases
    )
    clean_df = drop_leaks(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 8]
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(cases)
    assert find_leaks(docs.limit(0), benchmark).isEmpty()
