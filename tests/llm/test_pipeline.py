"""Test the pipeline end to end on a synthetic corpus with content for each stage to remove."""

import corpus_pipeline
from cardiflow.session import create_local_dataframe
from cardiflow.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import append_table_file

QUESTION = random_text("question", 20)
FOOTER = random_text("footer", 12)
STORY = random_text("story", 200)


def run(spark, tmp_path, rows, labels=(), item=QUESTION):
    docs = with_conflicting_columns(make_documents(spark, rows))
    append_table_file(tmp_path, "documents", docs)
    append_table_file(
        tmp_path,
        "labels",
        create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
    )
    benchmark = create_local_dataframe(
        spark, [(1, item)], "item_id bigint, text string"
    )
    append_table_file(tmp_path, "benchmark", benchmark)
    return (
        docs,
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect(),
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [
        (n, f"{random_text(n, 40)}\n{FOOTER}", ["a", "b", None][n % 3])
        for n in range(30)
    ]
    toxic = [(n, f"{random_text(n, 40)} gwarp gwarp") for n in range(30, 40)]
    near_duplicate = replace_random_words(STORY, 1, 0).replace(" ", "\n", 100)
    duplicates_and_leaks = [
        (40, STORY),
        (41, STORY),
        (42, near_duplicate),
        (43, f"{random_text(43, 99)} {QUESTION}"),
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (None, random_text("nameless", 9)),
        *[(52, random_text(52, 30_000))] * 2,
    ]
    labels = [(n, int(n >= 30)) for n in range(40)]
    docs, mixed_rows = run(
        spark, tmp_path, clean + toxic + duplicates_and_leaks + edge_cases, labels
    )

    input_ids = {row.doc_id for row in docs.collect()}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30, 40), [41], [42], [43]]
    ):
        stage_df = read_table(spark, tmp_path / "out", name)
        rows_by_id = {row.doc_id: row for row in stage_df.collect()}
        assert stage_df.columns == docs.columns
        assert input_ids - rows_by_id.keys() == set(removed_ids)
        input_ids = set(rows_by_id)
    assert stage_df.count() == len(rows_by_id)
    assert [n for n in range(30) if FOOTER in rows_by_id[n].text] == [0]
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sum(row.doc_id == 1 for row in mixed_rows) == 3
    assert sum(row.size for row in mixed_rows) == sum(
        len((row.text or "").split()) for row in rows_by_id.values()
    )


def test_leak_is_detected_after_line_deduplication(spark, tmp_path):
    item = "\n".join(random_text(("line", n), 16) for n in range(3))
    contaminated = [
        (n, f"{random_text(n, 40)} {item} {random_text(-n, 40)}") for n in (1, 2)
    ]
    _, mixed_rows = run(spark, tmp_path, [*contaminated, (3, STORY)], item=item)

    deduped_doc = (
        read_table(spark, tmp_path / "out", "jaccard_join").filter("doc_id = 2").first()
    )
    assert [line in deduped_doc.text for line in item.split("\n")] == [
        True,
        False,
        True,
    ]
    assert {row.doc_id for row in mixed_rows} == {3}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, [])[1] == []
