import re

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.license_scan import LicenseScanner
from forecourt.llm.license_templates import BASE_PHRASES, TEMPLATES
from forecourt.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_words,
    make_documents_with_conflicting_columns,
    generate_text,
)

TOKENS = st.lists(st.integers(0, 3), max_size=12)


def brute_force_phrase_scan(text):
    """Return the word count and the (start, label) of every base phrase match."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in BASE_PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), matches


@settings(deadline=None)
@given(st.lists(TOKENS, max_size=3), TOKENS)
def test_matching_statistics_and_occurrences_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        longest_matches = {
            (seq_id, end): n
            for seq_id, sequence in enumerate(sequences)
            for end in range(len(sequence) + 1)
            for n in range(1, min(stop, end) + 1)
            if text[stop - n : stop] == sequence[end - n : end]
        }
        assert length == max(longest_matches.values(), default=0)
        assert {
            (seq_id, end): n for seq_id, end, n in automaton.places(state, length, 1)
        } == longest_matches


def test_finds_base_phrases_in_edge_case_rows(spark):
    texts = [
        None,
        "",
        "cc",
        "by",
        "CC-BY cc cc_by",
        "ccé by",
        "cc by",
        "All\nrights, RESERVED",
    ]
    texts += [
        "GNU Lesser General Public License",
        f"{generate_text(1, 50_000)} general public license",
    ]
    docs = make_documents_with_conflicting_columns(
        spark, [*enumerate(texts), (4, texts[4]), (None, "cc by")]
    )
    scanned_rows = LicenseScanner().scan(docs).collect()
    actual = [
        (r.doc_id, r.n_words, [(p.start, p.label) for p in r.phrases])
        for r in scanned_rows
    ]
    assert actual == [
        (row.doc_id, *brute_force_phrase_scan(row.text)) for row in docs.collect()
    ]


def test_finds_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 20)} {template} {generate_text(2, 20)}"
        for _, template in TEMPLATES
    ]
    actual = collect_by_id(LicenseScanner().scan(documents(spark, texts)))
    for doc_id, (label, _) in enumerate(TEMPLATES):
        assert (label, 20, actual[doc_id].n_words - 20, 1.0) in actual[doc_id].notices


def test_matches_edited_notices_but_not_fragments(spark):
    words = re.findall(r"\w+", dict(TEMPLATES)["mit"])
    edited = replace_words(
        " ".join([*words[:40], generate_text("name", 6), *words[40:]]), [10, 25, 70]
    )
    with_gap = " ".join([*words[:45], generate_text("gap", 30), *words[45:]])
    swapped = " ".join(words[45:] + words[:45])
    texts = [
        edited,
        f"{edited} {edited}",
        with_gap,
        swapped,
        "Apache License, Version 1.0",
    ]
    actual = collect_by_id(LicenseScanner().scan(documents(spark, texts)))
    assert actual[0].notices == [
        ("mit", 0, len(words) + 6, (len(words) - 3) / len(words))
    ]
    assert [len(actual[doc_id].notices) for doc_id in range(1, 5)] == [2, 0, 0, 0]


def test_supports_single_word_custom_phrases(spark):
    scanner = LicenseScanner([("left", "Copyleft")], [])
    (row,) = scanner.scan(documents(spark, ["a copyleft text"])).collect()
    assert row.phrases == [("left", 1, 2, 1.0)]
    assert scanner.scan(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    actual = collect_by_id(queries.license_scan(spark, medium_dir))
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        n_words, matches = brute_force_phrase_scan(doc.text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        row = actual.pop(doc.doc_id)
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (n_words, len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert ("mit" in row.labels) >= ("the MIT License" in doc.text)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert not actual
