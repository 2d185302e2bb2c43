import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import from_binary_array
from forecourt.llm.shingles import shingles, split_words

# Fragments that combine into words differing only in case, length, last byte or fragment order.
TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "abcdefgh",
    "ABCDEFG",
    "12345678",
    " ",
    "\n",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


def tokenize_texts(texts):
    return split_words(*from_binary_array(pa.array(texts, pa.string())))


def assert_one_to_one(values, hashes):
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_map_one_to_one_to_hashes(texts, width):
    expected_words = [(text or "").encode().lower().split() for text in texts]
    words = tokenize_texts(texts)
    assert_one_to_one(
        [word for doc_words in expected_words for word in doc_words], words.hashes
    )

    shingle_hashes, _ = shingles(words, words.offsets[:-1], words.offsets[1:], width)
    expected_shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in filter(None, expected_words)
        for start in range(max(len(doc_words) - width + 1, 1))
    ]
    assert_one_to_one(expected_shingles, shingle_hashes)


def test_hash_depends_on_every_byte_of_long_words():
    words = [
        "x" * n_before + "y" + "x" * n_after
        for n_before in range(40)
        for n_after in range(40)
    ]
    assert_one_to_one(words, tokenize_texts([" ".join(words)]).hashes)
