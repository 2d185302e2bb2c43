import pytest

from forecourt.llm import queries
from forecourt.llm.quality_classifier import CoTraining
from forecourt.runtime import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_documents_with_conflicting_columns,
    generate_text,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels_with_calibrated_scores(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    labels = queries.read_table(spark, medium_dir, "labels")
    model = CoTraining(lessons=100).fit(docs, labels.filter("doc_id % 2 = 0"))
    assert all(200 < n < 400 for n in model.n_pseudo_labels.values())
    rows = model.score(docs).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.97 * len(rows)
    assert sum((row.score - row.quality) ** 2 for row in rows) <= 0.02 * len(rows)


def test_query_scores_every_document_regardless_of_partitioning(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").repartition(5)
    model = CoTraining().fit(docs, queries.read_table(spark, small_dir, "labels"))
    expected = collect_by_id(model.score(docs))
    actual = collect_by_id(queries.quality_classifier(spark, small_dir))
    assert len(actual) == docs.count()
    assert all(
        row.score == pytest.approx(expected[doc_id].score, abs=1e-6)
        for doc_id, row in actual.items()
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (i, generate_text(i, 50) if i % 2 else "WIN!! $$$ " * (9 + i))
        for i in range(40)
    ]
    rows += [
        (1, generate_text(1, 50)),
        (None, generate_text(1, 50)),
        (50, None),
        (51, ""),
        (52, generate_text(0, 50_000)),
    ]
    docs = make_documents_with_conflicting_columns(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "'en' AS lang"
    )
    labels = [(i, i % 2) for i in range(30)] + [
        (1, 1),
        (2, 1),
        (None, 0),
        (3, None),
        (99, 1),
    ]
    actual = (
        CoTraining(rounds=1)
        .fit(docs, make_labels_df(spark, labels))
        .score(docs)
        .collect()
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.kept for row in actual[:40]] == [False, True] * 20
    assert (
        actual[1][1:] == actual[40][1:] == actual[41][1:]
        and actual[42][1:] == actual[43][1:]
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_insufficient_labels_produce_constant_score(spark):
    docs = documents(spark, [generate_text(i, 9 + i) for i in range(9)])
    trainer = CoTraining(())
    unlabeled_model = trainer.fit(docs.limit(0), make_labels_df(spark, []))
    assert unlabeled_model.score(docs.limit(0)).collect() == []
    assert {row[1:3] for row in unlabeled_model.score(docs).collect()} == {(True, 0.5)}
    positive_only_model = trainer.fit(
        docs, make_labels_df(spark, [(doc_id, 1) for doc_id in range(6)])
    )
    (score,) = {row.score for row in positive_only_model.score(docs).collect()}
    assert score > 0.5
