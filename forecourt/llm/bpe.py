"""Byte-level BPE encoding and decoding using a memory-mapped lexicon of frequent words.

Spark computes word counts over the corpus. The most frequent words are encoded once and compiled
into a minimal finite-state transducer, which each executor memory-maps. Other words fall back to
pairwise BPE merges. Both paths produce the same ids as the tokenizers library without added
special tokens, truncation or padding; the lexicon is only an optimisation. A special token that
appears in the text is encoded as its id.

Edge cases: each input row produces one output row, regardless of its id. Null text encodes to no
ids, and null ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced
with U+FFFD. Other columns are ignored. Long texts and long words are not truncated.
"""

import heapq
import json
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache, partial
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, desc, length, make_valid_utf8

from forecourt.errors import InputError
from forecourt.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from forecourt.llm.bounded import collect_first_rows
from forecourt.llm.documents import select_texts
from forecourt.llm.mapped import MappedArrays
from forecourt.llm.pretokenize import Splitter
from forecourt.llm.transducer import Transducer
from forecourt.llm.workers import iter_chunks, map_batches, map_chunks

# Together with ``n_words``, this bounds the size of the lexicon.
MAX_LEXICON_WORD_BYTES = 64

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, plus merge rules as (left, right, merged) triples in rank order."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    special_ids: np.ndarray
    merges: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load the vocabulary from a byte-level BPE tokenizer's JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or (
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            != (False, True)
            or config["normalizer"]
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        tokens |= {token["id"]: token["content"].encode() for token in added_tokens}
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            *from_binary_array(
                pa.array([tokens.get(token_id) for token_id in range(max(tokens) + 1)])
            ),
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array([token["id"] for token in added_tokens], np.int32),
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], np.int32
            ).ravel(),
        )

    @cached_property
    def specials(self) -> dict[bytes, int]:
        offsets = self.token_offsets
        return {
            self.token_bytes[
                offsets[token_id] : offsets[token_id + 1]
            ].tobytes(): token_id
            for token_id in self.special_ids.tolist()
        }

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], tuple[int, int]]:
        triples = self.merges.reshape(-1, 3).tolist()
        return {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(triples)}

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Encode a word by repeatedly merging the lowest-ranked pair, leftmost first."""
        if word in self.specials:
            return (self.specials[word],)
        ranks = self._ranks
        # Doubly linked list. The trailing None is the sentinel for both ends and never merges.
        ids = [*self.byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((ids[pos], ids[right])) is not rule:
                continue
            ids[pos], ids[right] = rule[1], None
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            if rule := ranks.get((ids[prev_pos[pos]], ids[pos])):
                heapq.heappush(heap, (rule, prev_pos[pos]))
            if rule := ranks.get((ids[pos], ids[right])):
                heapq.heappush(heap, (rule, pos))
        return tuple(token_id for token_id in ids if token_id is not None)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = ids.astype(np.int64)
        starts = self.token_offsets.take(ids, mode="clip")
        lengths = self.token_offsets.take(ids + 1, mode="clip") - starts
        texts = to_binary_array(
            self.token_bytes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder. Its vocabulary and lexicon are shipped to one session's executors."""

    splitter: Splitter
    arrays: MappedArrays

    @classmethod
    def compile(
        cls, docs: DataFrame, vocabulary: Vocabulary, n_words: int = 2**17
    ) -> "BpeCodec":
        """Build a codec whose lexicon holds the ``n_words`` most frequent words in ``docs``."""
        splitter = Splitter.with_specials(tuple(vocabulary.specials))
        count_batch_words = partial(_count_words, splitter=splitter)
        word_counts_df = (
            map_batches(
                _select_valid_utf8_texts(docs), count_batch_words, "word binary, n long"
            )
            .filter(length("word") <= MAX_LEXICON_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter("n > 1")
        )
        top_words = [
            bytes(word)
            for word, _ in collect_first_rows(
                word_counts_df, n_words, desc("n"), "word"
            )
        ]
        lexicon = {word: vocabulary.merge(word) for word in top_words}
        arrays = {
            field.name: getattr(component, field.name)
            for component in (vocabulary, Transducer.compile(lexicon))
            for field in fields(component)
        }
        return cls(splitter, MappedArrays.publish(docs.sparkSession, "lexicon", arrays))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row, returning ``doc_id`` and token ``ids``."""
        return map_chunks(
            _select_valid_utf8_texts(docs), self._encode, "doc_id long, ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's token ``ids``, returning ``doc_id`` and ``text``."""
        ids = array_compact(col("ids").cast("array<int>")).alias("ids")
        encoded_df = encoded_df.select(col("doc_id").cast("long"), ids)
        return map_batches(encoded_df, self._decode, "doc_id long, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning each row's ``ids`` and decoded ``text``."""

        def encode_and_decode(texts: pa.RecordBatch) -> pa.RecordBatch:
            encoded = self._encode(texts)
            return encoded.append_column("text", self._decode(encoded)["text"])

        return map_chunks(
            _select_valid_utf8_texts(docs),
            encode_and_decode,
            "doc_id long, ids array<int>, text string",
        )

    def _encode(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, lexicon = _open(self.arrays)
        data, offsets = from_binary_array(texts["text"])
        word_offsets = self.splitter.word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, lookup_offsets = lexicon.look_up(*from_binary_array(words.dictionary))
        starts = lookup_offsets[:-1]
        lengths = np.diff(lookup_offsets)

        miss_indices = np.flatnonzero(lengths == 0)
        fallback_ids = [
            vocabulary.merge(word)
            for word in words.dictionary.take(miss_indices).to_pylist()
        ]
        lengths[miss_indices] = list(map(len, fallback_ids))
        starts[miss_indices] = len(ids) + lengths_to_offsets(lengths[miss_indices])[:-1]
        ids = np.append(ids, np.fromiter(chain.from_iterable(fallback_ids), np.int32))

        word_indices = words.indices.to_numpy()
        id_offsets = lengths_to_offsets(lengths[word_indices])[
            np.searchsorted(word_offsets, offsets)
        ]
        ids = to_list_array(
            ids[concat_ranges(starts[word_indices], lengths[word_indices])], id_offsets
        )
        return pa.record_batch({"doc_id": texts["doc_id"], "ids": ids})

    def _decode(self, encoded: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, _ = _open(self.arrays)
        texts = vocabulary.decode(*from_list_array(encoded["ids"]))
        return pa.record_batch({"doc_id": encoded["doc_id"], "text": texts})


@lru_cache(maxsize=1)
def _open(mapped: MappedArrays) -> tuple[Vocabulary, Transducer]:
    arrays = mapped.open()
    return tuple(
        cls(*(arrays[f.name] for f in fields(cls))) for cls in (Vocabulary, Transducer)
    )


def _select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def _count_words(texts: pa.RecordBatch, splitter: Splitter) -> pa.RecordBatch:
    words = []
    for chunk in iter_chunks(texts):
        data, offsets = from_binary_array(chunk["text"])
        words.append(
            to_binary_array(data, splitter.word_offsets(data, offsets)).cast(
                pa.binary()
            )
        )
    return pa.record_batch(
        pa.chunked_array(words).value_counts().flatten(), ["word", "n"]
    )


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary file's character for each byte. Visible bytes map to themselves."""
    substitutes = count(256)
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(substitutes))
        for byte, is_visible in enumerate(visible_mask)
    ]
