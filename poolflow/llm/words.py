"""Tokenized texts as flat arrays, and n-gram hashing."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def _build_ascii_filter_table(allowed: str) -> bytes:
    return bytes(
        byte if byte > 0x7F or chr(byte) in allowed else 0x20 for byte in range(256)
    )


# Translation tables that replace all other ASCII characters with spaces.
LETTERS_TABLE = _build_ascii_filter_table(string.ascii_letters)
ALPHANUMERIC_TABLE = _build_ascii_filter_table(string.ascii_letters + string.digits)

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of `size` consecutive values along the last axis."""
    ngram_count = max(values.shape[-1] - size + 1, 0)
    hashes = np.full((*values.shape[:-1], ngram_count), size, np.uint64)
    for offset in range(size):
        hashes *= HASH_BASE
        hashes += values[..., offset : offset + ngram_count]
    return mix64(hashes)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i has the `vocabulary` IDs `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes | None = None) -> "Words":
        """Tokenize on ASCII whitespace, after applying the optional `translation_table`."""
        if translation_table:
            translated = [
                text.translate(translation_table)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
            texts = pa.array(translated, pa.binary()).view(pa.string())
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
        offsets = cumulative_counts[tokens.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    @property
    def text_count(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(self.text_count), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across processes."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.vocabulary_hashes[self.ids]

    @cached_property
    def _ids_by_hash(self) -> np.ndarray:
        return np.argsort(self.vocabulary_hashes)

    def places_in(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the index of each word's hash in `sorted_hashes`, or -1 if it is absent."""
        vocab_hashes = self.vocabulary_hashes[self._ids_by_hash]
        # Binary search is several times faster when the lookup keys are sorted too.
        ranks = np.searchsorted(vocab_hashes, sorted_hashes)
        ranks = ranks[ranks < len(vocab_hashes)]
        matches = np.flatnonzero(vocab_hashes[ranks] == sorted_hashes[: len(ranks)])
        indices = np.full(len(vocab_hashes), -1, np.int32)
        indices[self._ids_by_hash[ranks[matches]]] = matches
        return indices.take(self.ids)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop offsets in `ids` of each maximal run of True within one text."""
        continues_run = np.zeros(len(self.ids) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1
