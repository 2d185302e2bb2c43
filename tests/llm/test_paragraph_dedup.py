from collections import defaultdict

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.paragraph_dedup import Banding, ParagraphDedup
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)


def holders(texts, n_words):
    """Return the set of document IDs for each word n-gram that occurs in multiple documents."""
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        for start in range(len(words) - n_words + 1):
            doc_ids_by_ngram[b" ".join(words[start : start + n_words])].add(doc_id)
    return [doc_ids for doc_ids in doc_ids_by_ngram.values() if len(doc_ids) > 1]


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = ParagraphDedup().banding
    assert banding == Banding(n_bands=9, n_rows=4)
    hashes = np.random.default_rng(1).integers(0, 2**64, (5000, 100), np.uint64)

    def collision_rate(size):
        offsets = np.arange(len(hashes) + 1) * size
        left_keys, right_keys = (
            banding.keys(h.ravel(), offsets)
            for h in (hashes[:, :size], hashes[:, -size:])
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collision_rate(90) >= 0.985
    assert collision_rate(60) <= 0.03
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, max_bands=5)


def test_removes_whole_near_duplicate_paragraphs_and_clusters_transitively(spark):
    words = generate_text("chain", 140).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 41, 5)]
    dissimilar = replace_words(chain[0], range(0, 100, 12))
    texts = [
        f"{generate_text(i, 9)}\n{line}\n{generate_text(-1 - i, 9)}"
        for i, line in enumerate(chain)
    ]
    texts += [dissimilar, f"intro\n{replace_words(chain[-1], [50])}"]
    actual = collect_by_id(ParagraphDedup().find(documents(spark, texts)))
    expected = [
        f"{generate_text(i, 9)}\n{generate_text(-1 - i, 9)}"
        for i in range(1, len(chain))
    ]
    expected = [texts[0], *expected, dissimilar, "intro\n"]
    assert [actual[doc_id].text for doc_id in range(len(texts))] == expected
    assert [doc_id for doc_id, row in actual.items() if not row.n_shared] == [
        len(chain)
    ]


def test_removes_duplicate_fifty_word_passages_within_paragraphs(spark, no_broadcast):
    passages = [generate_text(f"passage {min(i // 2, 40)}", 50) for i in range(240)]
    contexts = [
        (f"{generate_text(i, 70)} a{i}", f"z{i} {generate_text(-1 - i, 70)}")
        for i in range(240)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    actual = collect_by_id(ParagraphDedup().find(documents(spark, texts)))
    for doc_id, passage in enumerate(passages):
        is_first = passages.index(passage) == doc_id
        assert actual[doc_id].text == (
            texts[doc_id] if is_first else " ".join(contexts[doc_id])
        )


def test_handles_edge_case_rows(spark):
    line = generate_text("line", 27)
    long_text = generate_text("long", 40_000)
    repeated = generate_text("twice", 60)
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (4, line),
        (5, f"{repeated}\n{repeated}"),
        (None, repeated),
    ]
    rows += [(7, long_text), (6, long_text), (6, long_text)]
    actual = collect_by_id(
        ParagraphDedup().find(make_documents_with_conflicting_columns(spark, rows))
    )
    expected = {
        1: "",
        2: "",
        3: line,
        4: line,
        5: f"{repeated}\n{repeated}",
        6: long_text,
        7: "",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert actual[7].spans == [(0, len(long_text.encode()))]


def test_handles_empty_input(spark):
    assert ParagraphDedup().find(documents(spark, [])).collect() == []


def test_query_deduplicates_shared_passages_and_preserves_other_documents(
    spark, medium_dir
):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")["doc_id", "text"].collect()
    )
    actual = collect_by_id(queries.paragraph_dedup(spark, medium_dir))
    flagged_ids = {doc_id for doc_id, row in actual.items() if row.has_repeats}
    assert (
        set()
        < set().union(*holders(texts, 50))
        <= flagged_ids
        <= set().union(*holders(texts, 20))
    )
    assert all(
        actual[doc_id].text == text
        for doc_id, text in texts.items()
        if doc_id not in flagged_ids
    )
    assert not holders({doc_id: row.text for doc_id, row in actual.items()}, 50)
