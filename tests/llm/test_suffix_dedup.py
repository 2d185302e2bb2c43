import hashlib
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import bwt, queries, suffix_dedup
from forecourt.llm.arrays import from_binary_array
from forecourt.llm.minimizers import find_anchor_runs
from forecourt.llm.suffix_dedup import SuffixDedup
from forecourt.operators.joins import lookup
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes), max_size=4
)


def pack_strings(strings):
    return from_binary_array(pa.array(strings, pa.binary()))


def brute_force_dedup(texts, window):
    """Yield the removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, dedup, texts):
    rows_by_id = collect_by_id(dedup.find(documents(spark, texts)))
    actual = [
        (list(map(tuple, rows_by_id[doc_id].spans)), rows_by_id[doc_id].kept)
        for doc_id in range(len(texts))
    ]
    assert actual == list(brute_force_dedup(texts, dedup.window))


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 12))
def test_bwt_merge_sorts_all_suffixes_and_computes_lcp_array(groups, depth):
    merged = bwt.merge(
        [bwt.Shard.of(*pack_strings(strings)) for strings in groups], depth
    )
    suffix_iters = [
        iter(sorted(s[i : i + depth] for s in strings for i in range(len(s) + 1)))
        for strings in groups
    ]
    suffixes = [next(suffix_iters[shard]) for shard in merged.interleave]
    assert all(next(suffix_iter, None) is None for suffix_iter in suffix_iters)
    assert suffixes == sorted(suffixes)
    expected = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert merged.common_prefix[1:-1].tolist() == expected


@settings(deadline=None)
@given(STRINGS, st.integers(1, 6), st.integers(0, 5))
def test_each_window_has_one_anchor_shared_by_equal_windows(
    strings, anchor_length, extra_length
):
    window = anchor_length + extra_length
    runs = find_anchor_runs(*pack_strings(strings), window, anchor_length)
    anchor_by_window, positions = {}, []
    for row, start, stop, anchor in zip(
        runs.rows, runs.starts, runs.stops, runs.anchors
    ):
        for offset in range(start, stop):
            assert (
                anchor_by_window.setdefault(
                    strings[row][offset : offset + window], anchor
                )
                == anchor
            )
            positions.append((row, offset))
    assert positions == [
        (i, offset)
        for i, s in enumerate(strings)
        for offset in range(len(s) - window + 1)
    ]


def test_duplicate_spans_match_brute_force(spark):
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    full_window = "".join(chr(33 + (7 * i + i * i // 9) % 90) for i in range(200))
    texts = [
        None,
        "",
        "short",
        "short",
        f"{generate_text(1, 50)} {passage} {generate_text(2, 50)}",
        f"{passage} {generate_text(3, 9)} {passage}",
        long_text,
        replace_words(long_text, range(0, 30_000, 41)),
        "ab " * 30_000,
        "z" * 200,
        "y" * 201,
        f"é{full_window}é",
        f"©{full_window}ß",
        full_window[:199],
        full_window[:100],
        full_window[100:],
    ]
    assert_matches_brute_force(spark, SuffixDedup(), texts)


def test_repartitions_oversized_buckets_without_missing_duplicates(spark, no_broadcast):
    passage = generate_text("passage", 25)
    texts = [
        f"{generate_text(i, 4)} {replace_words(passage, [i % 25])} {generate_text(-i, 4)}"
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark, SuffixDedup(window=15, bucket_bytes=40, n_shards=3), texts + texts[:5]
    )


def test_join_rows_per_near_duplicate_are_bounded_regardless_of_overlap(
    spark, monkeypatch
):
    join_row_counts = []

    def lookup_spy(rows, table, keys, **options):
        matches = lookup(rows, table, keys, **options)
        if keys == ["digest"]:
            join_row_counts.append(matches.selectExpr("explode_outer(runs)").count())
        return matches

    monkeypatch.setattr(suffix_dedup, "lookup", lookup_spy)
    original = generate_text("original", 600)
    # Each edit appears in two texts, so some windows are duplicated only across splits of a bucket.
    texts = [f"{i} {replace_words(original, [i % 100 * 6])} {i}" for i in range(200)]
    assert_matches_brute_force(
        spark, SuffixDedup(bucket_bytes=2**18), texts + texts[:5]
    )
    assert 0 < sum(join_row_counts) < 20 * len(texts)


def test_remove_preserves_valid_utf8_and_other_columns(spark):
    shared = "x".join(generate_text("shared", 60).split())
    # In UTF-8, the characters before the passage share their last byte, and those after it their first.
    rows = [
        (1, f"one é{shared}é end"),
        (2, f"two ©{shared}ß fin"),
        (3, shared),
        (4, None),
    ]
    rows += [
        (5, generate_text(5, 80)),
        (5, generate_text(5, 80)),
        (None, generate_text(5, 80)),
    ]
    docs = make_documents_with_conflicting_columns(spark, rows)
    deduped = SuffixDedup().remove(docs)
    assert deduped.columns == docs.columns
    deduped = collect_by_id(deduped)
    expected = {1: "one  end", 2: "two  fin", 4: None, 5: generate_text(5, 80)}
    assert {doc_id: row.text for doc_id, row in deduped.items()} == expected
    assert set(deduped[1][2:]) == {"mine"}


def test_handles_empty_input(spark):
    assert SuffixDedup().find(documents(spark, [])).collect() == []


def test_rejects_non_positive_settings():
    with pytest.raises(ValueError):
        SuffixDedup(window=0)


def test_query_matches_brute_force(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    actual = collect_by_id(queries.suffix_dedup(spark, small_dir))
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc.text for doc in docs], 200), strict=True
    ):
        n_bytes = len(doc.text.encode())
        expected = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert actual[doc.doc_id][1:] == expected
