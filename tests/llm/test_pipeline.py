import hashlib

import corpus_pipeline
from forecourt.runtime import create_small_df, snapshot
from tests.llm.corpus import (
    collect_by_id,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)

ITEM = generate_text("item", 30)
PASSAGE = generate_text("passage", 60)
BASE = generate_text("base", 150)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 120) for doc_id in range(10, 40)} | {
    40: generate_text("long", 30_000)
}
# The low-quality text, duplicates and benchmark contamination are synthetic test data.
EDGE_CASE_TEXTS = {
    0: None,
    1: "too short",
    2: generate_text("junk", 2000).upper().replace(" ", "!! "),
    3: BASE,
    4: BASE,
    5: replace_words(BASE, [70]),
    6: f"{generate_text(6, 50)} <{PASSAGE}>",
    7: f"({PASSAGE}) {generate_text(7, 50)}",
    8: f"{generate_text(8, 50)} {replace_words(ITEM, [5, 15, 25])}",
}


def write_tables(spark, data_dir, rows) -> str:
    docs = make_documents_with_conflicting_columns(spark, rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'crawl' AS source",
        "bigint(length(text)) AS n_chars",
    )
    labels = [(doc_id, 1, None) for doc_id in CLEAN_TEXTS if rows]
    tables = {
        "documents": docs,
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = EDGE_CASE_TEXTS | CLEAN_TEXTS
    data_dir = write_tables(
        spark,
        tmp_path,
        [*texts.items(), (10, CLEAN_TEXTS[10]), (None, generate_text(9, 50))],
    )
    docs, remaining_ids_per_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = snapshot(stage(spark, docs, data_dir))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        remaining_ids_per_stage.append(
            {row.doc_id for row in docs.collect()} - set(CLEAN_TEXTS)
        )
    assert remaining_ids_per_stage == [
        {None, 3, 4, 5, 6, 7, 8},
        {3, 6, 7, 8},
        {3, 6, 7, 8},
        {3, 6, 7},
    ]

    expected = CLEAN_TEXTS | {
        3: BASE,
        6: f"{generate_text(6, 50)} <>",
        7: f"() {generate_text(7, 50)}",
    }
    assert collect_by_id(docs) == {
        doc_id: (doc_id, t, None, "crawl", len(t)) for doc_id, t in expected.items()
    }
    tokens = collect_by_id(corpus_pipeline.encode_tokens(spark, docs, data_dir))
    assert {doc_id: row.decoded_sha256 for doc_id, row in tokens.items()} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (tokens.columns, tokens.count()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        0,
    )
