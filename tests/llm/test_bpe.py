import hashlib
import os
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.arrays import from_binary_array
from forecourt.llm.bpe import BpeCodec, Vocabulary
from forecourt.llm.pretokenize import Splitter
from forecourt.llm.transducer import Transducer
from forecourt.runtime import create_small_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_documents_with_conflicting_columns,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"'''stdm   \n\t\x1c\x85\xa0.1é字😀S<",
    "re",
    "ll",
    "ve",
    "<|endoftext|>",
    "|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)
WORDS = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=5).map(bytes)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pretokenize_texts(vocabulary, texts):
    data, offsets = from_binary_array(pa.array(texts, pa.string()))
    word_offsets = Splitter.with_specials(tuple(vocabulary.specials)).word_offsets(
        data, offsets
    )
    return [data[start:end].tobytes() for start, end in pairwise(word_offsets)]


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=4))
def test_pretokenize_and_merge_match_reference(vocabulary, library, texts):
    ids = [
        token_id
        for word in pretokenize_texts(vocabulary, texts)
        for token_id in vocabulary.merge(word)
    ]
    assert ids == [
        token_id for text in texts for token_id in encode_with_reference(library, text)
    ]


def test_pretokenize_matches_reference_for_all_code_points(vocabulary, library):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    expected_lengths = [
        end - start for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        len(word.decode()) for word in pretokenize_texts(vocabulary, [text])
    ] == expected_lengths


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), min_size=1).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    ids, offsets = Transducer.compile(lexicon).look_up(
        *from_binary_array(pa.array(words, pa.binary()))
    )
    assert [tuple(ids[start:end]) for start, end in pairwise(offsets)] == [
        lexicon.get(w, ()) for w in words
    ]


def test_transducer_shares_suffix_states():
    walk = {b"walked": (1, 8), b"walking": (1, 9)}
    talk = {b"talked": (2, 8), b"talking": (2, 9)}
    assert Transducer.compile(walk | talk).n_states == Transducer.compile(walk).n_states


def test_edge_case_rows_round_trip_with_small_lexicon(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "it's  <|endoftext|> done\n\n",
        "a" * 50_000,
        generate_text(1, 20_000),
        "😀字",
    ]
    docs_df = make_documents_with_conflicting_columns(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]
    )
    codec = BpeCodec.compile(docs_df, vocabulary, n_words=20)
    encoded_df = codec.encode(docs_df)
    rows = docs_df.collect()
    assert encoded_df.collect() == [
        (row.doc_id, encode_with_reference(library, row.text)) for row in rows
    ]
    assert codec.decode(encoded_df).collect() == [
        (row.doc_id, row.text or "") for row in rows
    ]


def test_decoding_arbitrary_ids_matches_reference_with_empty_lexicon(
    spark, vocabulary, library
):
    codec = BpeCodec.compile(documents(spark, []), vocabulary)
    assert codec.round_trip(documents(spark, [])).collect() == []
    sequences = [
        None,
        [],
        [50256, 50257, 70_000, 13],
        list(range(400)),
        list(range(255, 90, -1)),
    ]
    encoded_df = create_small_df(
        spark, enumerate(sequences), "doc_id long, ids array<int>"
    )
    expected = [
        library.decode(ids or [], skip_special_tokens=False) for ids in sequences
    ]
    assert [row.text for row in codec.decode(encoded_df).collect()] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference(spark, medium_dir, library):
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, medium_dir))
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        ids = encode_with_reference(library, doc.text)
        texts = (",".join(map(str, ids)), doc.text)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert rows_by_id.pop(doc.doc_id)[1:] == (len(ids), *digests)
    assert not rows_by_id
