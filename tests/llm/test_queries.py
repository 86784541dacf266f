"""Test the built-in corpus queries on the sample tables."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardiflow.llm import queries, statements
from cardiflow.llm.__main__ import main
from tests.llm.support import words
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_token_counts import tokenizer_path, reference_token_counter
from tests.support import assert_same_rows, collect_by_key, run_sql


@pytest.fixture(scope="module")
def corpus_dir(data_dir) -> str:
    return str(Path(data_dir).with_name("sf0.01"))


def sample(directory: str, table: str, key_col: str, value_col: str) -> dict:
    columns = pq.read_table(f"{directory}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
        (queries.benchmark_leaks, statements.BENCHMARK_LEAKS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near_duplicates", "benchmark_leaks", "archived_pages"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    assert_same_rows(query(spark, corpus_dir), run_sql(corpus_dir, statement))


def test_toxicity_predictions_match_held_out_labels(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    scores = collect_by_key(queries.toxicity_scores(spark, dataset_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labels = sample(dataset_dir, "labels", "doc_id", "toxic").items()
    held_out = [
        (toxic, scores[n].predicted) for n, toxic in labels if scores[n].held_out
    ]
    y_true, y_pred = np.array(held_out).T
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_pred[y_true == 0].mean() < 0.01


def test_language_model_scores_all_tokens_and_trains_on_four_folds(spark, corpus_dir):
    scores = collect_by_key(queries.language_model_scores(spark, corpus_dir), "doc_id")
    texts = sample(corpus_dir, "documents", "doc_id", "text")
    n_tokens = {n: len(words(text)) + 1 for n, text in texts.items()}
    n_train_tokens = sum(
        size for n, size in n_tokens.items() if zlib.crc32(b"%d" % n) % 5 != 1
    )
    assert {n: row.n_tokens for n, row in scores.items()} == n_tokens
    assert {row.train_tokens for row in scores.values()} == {n_train_tokens}
    assert (
        np.median([row.bits_per_byte for row in scores.values() if row.held_out]) < 2.5
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    scores = queries.language_model_scores(
        spark, str(Path(data_dir).with_name("sf0.1"))
    )
    held_out = scores.where("held_out").toPandas()
    assert held_out["score"].sum() > held_out["base_score"].sum()
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.8


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    reference_count = reference_token_counter(tokenizer_path(queries.TOKENIZER_FILE))
    expected = {
        n: reference_count(t)
        for n, t in sample(corpus_dir, "documents", "doc_id", "text").items()
    }
    actual = collect_by_key(queries.token_counts(spark, corpus_dir), "doc_id")
    assert {n: row.n_tokens for n, row in actual.items()} == expected
    assert all(row.over_limit == (row.n_tokens > 2048) for row in actual.values())
    assert any(row.n_chunks > 1 for row in actual.values())


def test_neighbour_recall(spark, corpus_dir):
    vectors = sample(corpus_dir, "embeddings", "vec_id", "embedding")
    points = np.array([vectors[n] for n in range(len(vectors))])
    expected = {
        (q, n)
        for q in range(0, len(points), 50)
        for n, _ in exact_neighbours(points, q, 5)
    }
    actual = collect_by_key(
        queries.embedding_neighbours(spark, corpus_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected & actual.keys()) >= 0.9 * len(expected)


def test_source_mix_preserves_corpus_size(spark, corpus_dir):
    plan = queries.source_mix(spark, corpus_dir).toPandas()
    assert abs(plan["taken"].sum() - plan["size"].sum()) <= plan["source"].nunique() / 2
    assert (plan["taken"] <= 3 * plan["size"]).all()


def test_valid_chats_need_no_repair(spark, corpus_dir):
    chats = queries.formatted_chats(spark, corpus_dir).toPandas()
    assert chats["n_turns"].sum() == len(
        pq.read_table(f"{corpus_dir}/conversations.parquet")
    )
    assert not chats["cost"].any()


def test_deduplicated_lines_are_unique(spark, corpus_dir):
    deduped_docs = collect_by_key(
        queries.deduplicated_lines(spark, corpus_dir), "doc_id"
    )
    lines = [
        line
        for row in deduped_docs.values()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert (
        deduped_docs.keys() == sample(corpus_dir, "documents", "doc_id", "text").keys()
    )
    assert len(lines) == len(set(lines))


def test_cli_writes_result_table_and_archives(spark, data_dir, tmp_path):
    main(["archived_pages", data_dir, str(tmp_path)])
    payload_sizes = sample(str(tmp_path), "archived_pages", "page_id", "payload_bytes")
    pages = sample(data_dir, "pages", "page_id", "html")
    assert payload_sizes == {
        page_id: len(html.encode()) for page_id, html in pages.items()
    }
    assert any((tmp_path / "archives").glob("*.warc.gz"))
