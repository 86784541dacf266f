"""Test text normalization, lexicon matching and lexicon fitting. All insults are synthetic test data."""

import math
import random

import pytest

from cardiflow.llm.lexicon import Lexicon, LexiconMatcher
from cardiflow.llm.toxicity import (
    ENGLISH_INSULTS,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from cardiflow.session import create_local_dataframe
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    sorted_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT! Idiots, all.", {"idiot*": 2}),
        ("1d10t and 1oser and a$$hole", {"idiot*": 1, "loser*": 1, "asshole*": 1}),
        ("m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n", {"moron*": 1}),
        ("\N{FULLWIDTH LATIN SMALL LETTER S}tü\N{ZERO WIDTH SPACE}p!d", {"stupid*": 1}),
        ("shut \n up", {"shut up": 1}),
        ("an oxymoron, a dumbbell, the year 1975", {}),
        ("The tr4sh can holds pond scum, you trash", {"trash": 1}),
        ("trash trash$$$ trash", {"trash": 3}),
        ("l053r, 1d107 and @$$hole", {"loser*": 1, "idiot*": 1, "asshole*": 1}),
        ("b4574rd, dumb@$$!!!", {"bastard*": 1, "dumbass*": 1}),
        ("you!!!idiot, 2024trash and a trash can2024", {"idiot*": 1, "trash": 1}),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, hits):
    assert LexiconMatcher(ENGLISH_INSULTS).read(text).hits == hits


def test_score_normalizes_hits_by_text_length():
    matcher = LexiconMatcher(Lexicon({"foo": 2.0, "bar*": 0.5}, bias=-1.0))
    short_score, long_score = (
        matcher.read(f"foo barn foo {random_text(0, n - 3)}").score for n in (50, 950)
    )
    assert [short_score, long_score] == pytest.approx(
        [1 / (1 + math.exp(1 - x)) for x in (4.5, 0.45)]
    )
    assert LexiconMatcher(Lexicon({}, bias=0.0)).read("foo").score == 0.5


def test_edge_case_rows_are_scored_and_filtered(spark):
    text_with_toxic_suffix = random_text(0, 100_000) + " moron" * 2_000
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (3, "fine"),
        (3, "fine"),
        (4, text_with_toxic_suffix),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    scored_df = score_toxicity(docs).selectExpr("doc_id", "score >= 0.5", "item")
    assert sorted_rows(scored_df.collect()) == sorted_rows(
        (doc_id, doc_id in (None, 4), "mine") for doc_id, _ in rows
    )
    clean_df = drop_toxic(docs)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 3]
    assert score_toxicity(docs.limit(0)).isEmpty()


def test_learned_stems_match_unseen_variants_in_held_out_texts(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        insults = [
            f"gwarp{random_text((doc_id, n), 1)}" for n in range(3 * (doc_id % 7 == 0))
        ]
        return " ".join(
            [random_text(rng.randrange(300), 1) for _ in range(80)] + insults
        )

    docs = with_conflicting_columns(
        make_documents(spark, [(500, None), *((n, make_text(n)) for n in range(500))])
    )
    noisy_labels = [(n, int(n % 7 == 0) ^ (n % 97 == 5)) for n in range(350)]
    labels = create_local_dataframe(
        spark, [*noisy_labels, (None, 1), (400, None), (0, 0), (500, 0)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(docs, labels, max_labelled=300)
    flagged_df = score_toxicity(docs, lexicon).filter("doc_id >= 350 AND score >= 0.5")
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(350, 500, 7)
    )
    assert fit_lexicon(docs.repartition(5), labels, max_labelled=300) == lexicon


@pytest.mark.parametrize(("n_edits", "max_labelled"), [(0, 200), (40, 300), (40, 150)])
def test_heavily_duplicated_toxic_text_does_not_mask_other_terms(
    spark, n_edits, max_labelled
):
    rng = random.Random(0)
    long_toxic_text = random_text("rant", 3_000)

    def make_text(doc_id: int) -> str:
        insults = ["gwarp"] * 3 * (doc_id % 7 == 0)
        return " ".join(
            [random_text(rng.randrange(300), 1) for _ in range(80)] + insults
        )

    duplicates = [
        (n, replace_random_words(long_toxic_text, n_edits, n)) for n in range(-100, 0)
    ]
    docs = make_documents(
        spark, [*duplicates, *((n, make_text(n)) for n in range(280))]
    )
    labels = create_local_dataframe(
        spark, [(n, int(n < 0 or n % 7 == 0)) for n in range(-100, 200)], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(docs, labels, max_labelled=max_labelled)
    flagged_df = score_toxicity(docs, lexicon).filter("doc_id >= 200 AND score >= 0.5")
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(203, 280, 7)
    )
    assert not LexiconMatcher(lexicon).read(long_toxic_text).hits


def test_regression_includes_all_overrepresented_terms(spark):
    insults = random_text("insults", 2_000).split()
    toxic = [
        f"{insult} {random_text((insult, n), 1)}"
        for insult in insults
        for n in range(4)
    ]
    texts = toxic + [random_text(n, 12) for n in range(len(toxic))]
    labels = create_local_dataframe(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    matcher = LexiconMatcher(
        fit_lexicon(make_documents(spark, enumerate(texts)), labels)
    )
    assert sum(matcher.read(insult).score >= 0.5 for insult in insults) == len(insults)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (9, 1)]])
def test_fit_returns_default_lexicon_when_a_class_is_missing(spark, labels):
    docs = make_documents(spark, [(1, "a"), (2, "b")])
    assert (
        fit_lexicon(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))
        == ENGLISH_INSULTS
    )


@pytest.mark.parametrize("texts", [(None, ""), ("same", "same")])
def test_uninformative_texts_leave_weights_unchanged(spark, texts):
    docs = make_documents(spark, enumerate(texts, 1))
    lexicon = fit_lexicon(
        docs, create_local_dataframe(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert lexicon.weights == ENGLISH_INSULTS.weights
    assert drop_toxic(docs, lexicon).count() == 2
