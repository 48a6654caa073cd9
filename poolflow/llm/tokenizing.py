"""Batch tokenization that produces exactly the same token ids as the `tokenizers` library.

In a plain byte-level BPE, tokens never span the start of a word. For these tokenizers, each
distinct word in a batch is encoded only once using tiktoken, which is about ten times faster.
"""

import json
import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from poolflow.errors import InvalidInputError

TOKEN_DTYPE = np.dtype("<u4")
SPACE_BYTE = 0x20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORDS_PER_CALL = 512
# tiktoken can take quadratic time on long words, so those fall back to `tokenizers`.
LONG_WORD_BYTES = 256


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local folder, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name).read_text(encoding="utf-8")


class Encoder:
    """Encodes text with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids for each text. `texts` must not contain nulls."""
        return [self._encode_text(text) for text in texts.to_pylist()]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE"):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and merge_ids == sorted(set(merge_ids))
        and len(model["vocab"].keys() - {token["content"] for token in added_tokens})
        == 256 + len(merge_ids)
        and not any(" " in token["content"] for token in added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_char_to_byte_map() -> dict[int, int]:
    """Map a byte-level vocabulary's code points above 255 to bytes. Others map to themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE_BYTE or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordwiseEncoder(Encoder):
    """A faster encoder for plain byte-level BPE that produces the same ids as `Encoder`."""

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = {
            str(token): n
            for n, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        char_to_byte = _build_char_to_byte_map()
        vocabulary = self._tokenizer.get_vocab()
        ranks = {
            token.translate(char_to_byte).encode("latin-1"): vocabulary[token]
            for token in vocabulary.keys() - added_tokens.keys()
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

        bytes_to_id = ranks | {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(bytes_to_id.values()) + 1, np.int32)
        self._token_bytes[list(bytes_to_id.values())] = list(map(len, bytes_to_id))
        self._starts_word = np.arange(256) > SPACE_BYTE
        self._starts_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, end included, that marks spaces followed by a word."""
        spaces = np.flatnonzero(data[:-1] == SPACE_BYTE)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[spaces] = self._starts_word[data[1:][spaces]]
        return is_start

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated batches, then assign tokens to words by byte offset."""
        data, offsets = _get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        is_batch_start = ~self._word_starts(data)[offsets]
        is_batch_start[:-1] |= sizes < 2
        is_batch_start[::WORDS_PER_CALL] = True

        id_batches = [np.empty(0, TOKEN_DTYPE)]
        for start, stop in pairwise(np.flatnonzero(is_batch_start)):
            text = data[offsets[start] : offsets[stop]].tobytes().decode()
            if sizes[start:stop].max() > LONG_WORD_BYTES:
                id_batches.append(self._encode_text(text))
            else:
                id_batches.append(
                    self._merger.encode_to_numpy(text, allowed_special="all")
                )
        ids = np.concatenate(id_batches)
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(offsets, side="right"), ids
        )

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids for each text. `texts` must not contain nulls."""
        data, offsets = _get_bytes_and_offsets(texts.cast(pa.string()))
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        tokens = self._encode_words(words.dictionary).take(words.indices)
        ids = tokens.values.to_numpy()
        token_offsets = tokens.offsets.to_numpy()
        return [
            ids[start:stop]
            for start, stop in pairwise(
                token_offsets[word_offsets.searchsorted(offsets)]
            )
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the fastest encoder for a tokenizer definition, cached per worker across tasks."""
    encoder_cls = (
        WordwiseEncoder if _is_plain_byte_level(json.loads(definition)) else Encoder
    )
    return encoder_cls(definition)
