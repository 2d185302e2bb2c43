import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from forecourt.llm import queries
from forecourt.llm.quality_rules import QualityRules, ngram_buckets
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_documents_with_conflicting_columns,
    get_physical_plan,
    generate_text,
)


def brute_force(text):
    """Return the five quality counts and whether the text fails the base rules."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force_and_scores_are_zero_without_target(spark):
    five_gram = generate_text("five", 5)
    texts = [
        None,
        "",
        " \n\n \n ",
        "a\nb\na\na \n\ta\r\na",
        "😀 <b>#é x</b>\v|",
        "la " * 6,
    ]
    texts += [
        generate_text(9, 9),
        generate_text(10, 10),
        f"{generate_text(1, 30_000)} {five_gram}\n{five_gram}",
        "la " * 30_000,
    ]
    texts += [
        f"{five_gram} {generate_text(2, 40)} {five_gram}",
        f"{five_gram} {generate_text(2, 39)} {five_gram}",
    ]
    docs = documents(spark, texts)
    actual = collect_by_id(QualityRules().fit(docs, docs.limit(0)).judge(docs))
    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )
    assert all(
        row.score == 0 and row.kept != row.base_failed for row in actual.values()
    )


def test_score_is_mean_log_ratio(spark):
    docs = documents(
        spark,
        [generate_text(1, 300), generate_text(2, 300), "BUY!! NOW!! " * 20, "one, two"],
    )
    buckets = dict(docs.select("doc_id", ngram_buckets(col("text"), 64)).collect())
    assert len(buckets[3]) == 5
    raw_counts = Counter(sum(buckets.values(), []))
    target_counts = Counter(buckets[0] + buckets[1])
    actual = collect_by_id(
        QualityRules(n_buckets=64).fit(docs, docs.where("doc_id < 2")).judge(docs)
    )
    for doc_id, doc_buckets in buckets.items():
        ratios = [
            (target_counts[b] + 8)
            / (raw_counts[b] * target_counts.total() / raw_counts.total() + 8)
            for b in doc_buckets
        ]
        expected = sum(map(math.log, ratios)) / len(doc_buckets)
        assert actual[doc_id].score == pytest.approx(expected, abs=1e-5)


def test_remove_filters_each_row_independently(spark):
    clean_text = generate_text("good", 40)
    docs = make_documents_with_conflicting_columns(
        spark,
        [(1, clean_text), (1, clean_text), (None, clean_text), (2, None), (3, "short")],
    )
    filtered_df = QualityRules().fit(docs, docs).remove(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


def test_keeps_heavily_duplicated_clean_text(spark):
    # The low-quality text is synthetic test data.
    texts = [generate_text(i, 200) for i in range(200)] + [
        generate_text("junk", 2000).replace(" ", "!! ")
    ]
    results = []
    for n_copies in (1, 100):
        docs = documents(spark, texts + [generate_text("popular", 200)] * n_copies)
        results.append(
            collect_by_id(
                QualityRules().fit(docs, docs.where("doc_id < 100")).judge(docs)
            )
        )
    baseline, with_duplicates = results
    assert [doc_id for doc_id, row in with_duplicates.items() if not row.kept] == [200]
    assert all(
        row.score == pytest.approx(with_duplicates[doc_id].score, abs=1e-5)
        for doc_id, row in baseline.items()
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert QualityRules().fit(docs, docs).judge(docs).collect() == []


def test_separates_held_out_documents_by_quality(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    trusted_ids = queries.read_trusted_doc_ids(spark, medium_dir).where(
        "doc_id % 2 = 0"
    )
    labels = queries.read_table(spark, medium_dir, "labels").where("doc_id % 2 = 1")
    rows = (
        QualityRules()
        .fit(docs, trusted_ids)
        .judge(docs)
        .join(labels, "doc_id")
        .collect()
    )
    high_quality_kept = [
        row.kept for row in rows if row.quality == 1 and not row.base_failed
    ]
    low_quality_kept = [
        row.kept for row in rows if row.quality == 0 and not row.base_failed
    ]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert low_quality_kept and sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_query_matches_brute_force_without_python_udfs_or_shuffle(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    result_df = queries.quality_rules(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    actual = {doc_id: row[1:7] for doc_id, row in collect_by_id(result_df).items()}
    assert actual == {doc_id: brute_force(text) for doc_id, text in texts.items()}
