from itertools import combinations

import numpy as np
import pytest
import regex

from forecourt.llm import queries
from forecourt.llm.decontamination import Decontamination
from forecourt.runtime import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def hash_words(text):
    return np.array(
        [hash(word) for word in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())]
    )


def brute_force_contamination(texts, items):
    """Return each document's matched items and covered word positions, comparing all windows."""
    items = [(item_id, hash_words(text)) for item_id, text in items]
    expected = {}
    for doc_id, text in texts.items():
        doc_hashes = hash_words(text)
        matched_ids = set()
        covered = set()
        for item_id, item_hashes in items:
            window_size = min(13, len(item_hashes))
            if not 7 <= window_size <= len(doc_hashes):
                continue
            word_matches = np.equal.outer(doc_hashes, item_hashes).astype(np.int8)
            n_doc_windows, n_item_windows = (
                len(doc_hashes) - window_size + 1,
                len(item_hashes) - window_size + 1,
            )
            match_counts = sum(
                word_matches[i : i + n_doc_windows, i : i + n_item_windows]
                for i in range(window_size)
            )
            for start in np.flatnonzero(
                (match_counts >= (11 if window_size == 13 else window_size)).any(axis=1)
            ):
                matched_ids.add(item_id)
                covered.update(range(start, start + window_size))
        expected[doc_id] = (sorted(matched_ids), covered)
    return expected


parametrize_verification_modes = pytest.mark.parametrize(
    "search",
    [Decontamination(), Decontamination(max_comparisons=0)],
    ids=["compared", "hashed"],
)


@parametrize_verification_modes
def test_matches_any_two_substitutions_but_not_three(spark, search):
    item = generate_text("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{generate_text(i, i % 9)} {replace_words(item, positions)}"
        for i, positions in enumerate(substitutions)
    ]
    rows_by_id = collect_by_id(
        search.find(documents(spark, texts), benchmark(spark, [(1, item)]))
    )
    assert [rows_by_id[i].contaminated for i in range(len(texts))] == [
        len(s) == 2 for s in substitutions
    ]


@parametrize_verification_modes
def test_spans_match_brute_force(spark, no_broadcast, search):
    long_item = generate_text("long", 60)
    short_item = generate_text("short", 9)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "too short to count"),
        (4, None),
    ]
    items += [(5, " ".join(long_item.split()[20:40])), (6, "la " * 30)]
    texts = [
        None,
        "",
        long_item.upper().replace(" ", ",\n"),
        f"{generate_text(1, 30_000)} {replace_words(long_item, range(0, 60, 5))} {generate_text(2, 7)} {short_item}",
        replace_words(short_item, [4]),
        "too short to count",
        " ".join(long_item.split()[:12]),
        "la " * 200,
        *[f"{generate_text(i, 5)} {long_item}" for i in range(150)],
    ]
    rows_by_id = collect_by_id(
        search.find(documents(spark, texts), benchmark(spark, items))
    )
    actual = {
        doc_id: (
            row.item_ids,
            {position for span in row.spans for position in range(*span)},
        )
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force_contamination(dict(enumerate(texts)), items)


def test_shared_prefix_avoids_pairwise_comparison(spark, monkeypatch):
    prefix = generate_text("stem", 9)
    items = [(i, f"{prefix} {generate_text(('question', i), 8)}") for i in range(100)]
    clean_texts = [
        f"{generate_text(i, 6)} {prefix} {generate_text(('other', i), 8)}"
        for i in range(100)
    ]
    contaminated_texts = [replace_words(text, [9, 10]) for _, text in items[:5]]
    pair_counts = []
    original_compared = Decontamination._compared

    def spy_compared(search, probes, sought):
        pair_counts.append(probes.join(sought, "seed").count())
        return original_compared(search, probes, sought)

    monkeypatch.setattr(Decontamination, "_compared", spy_compared)
    remaining_df = Decontamination().remove(
        documents(spark, clean_texts + contaminated_texts), benchmark(spark, items)
    )
    assert sorted(collect_by_id(remaining_df)) == list(range(100))
    assert sum(pair_counts) < 100


def test_remove_preserves_clean_rows_and_columns(spark):
    item = generate_text("item", 20)
    docs_df = make_documents_with_conflicting_columns(
        spark, [(1, item), (2, None), (3, "fine"), (3, "fine"), (None, "no id")]
    )
    remaining_df = Decontamination().remove(docs_df, benchmark(spark, [(None, item)]))
    assert remaining_df.columns == docs_df.columns
    assert sorted(collect_by_id(remaining_df)) == [2, 3]


def test_empty_tables(spark):
    text = generate_text(1, 20)
    search = Decontamination()
    assert (
        search.find(documents(spark, []), benchmark(spark, [(1, text)])).collect() == []
    )
    result_df = search.find(documents(spark, [text]), benchmark(spark, []))
    assert result_df.collect() == [(0, False, [], [], 0)]


@pytest.mark.parametrize("masks", [("1111111",), ("0110",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        Decontamination(masks=masks)


def test_query_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")["doc_id", "text"].collect()
    )
    expected = brute_force_contamination(
        texts, queries.read_table(spark, small_dir, "benchmark").collect()
    )
    rows_by_id = collect_by_id(queries.decontamination(spark, small_dir))
    assert any(row.contaminated for row in rows_by_id.values())
    assert {
        doc_id: (row.n_items, row.n_covered_words) for doc_id, row in rows_by_id.items()
    } == {
        doc_id: (len(item_ids), len(covered))
        for doc_id, (item_ids, covered) in expected.items()
    }
