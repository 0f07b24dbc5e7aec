"""Tokenize texts with the ``tokenizers`` library, encoding each distinct word once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from motorledger.llm.arrays import lengths_to_offsets
from motorledger.llm.batches import chunk_bounds
from motorledger.llm.texts import buffer_to_strings, strings_to_buffer

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 1 << 15
_PIECES_PER_STRING = 100
# Frequent words appear early, so a larger cache would use more memory for few extra hits.
_PIECE_CACHE_SIZE = 1 << 18


class TextEncoder:
    """Caching encoder whose output matches tokenizing whole texts without adding special tokens.

    A byte-level tokenizer never merges a non-whitespace character with the whitespace after it.
    Texts are split into pieces at these boundaries, and each distinct piece is encoded once per
    call, or only once overall if it is cached, which is about ten times faster. For other
    tokenizers, each text is a single piece.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's internal cache outlives the model, leaking megabytes per task in the worker.
        # Disabling it needs a private API; versions without that API still work but leak memory.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._cuts_words = _respects_word_boundaries(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        data, offsets = strings_to_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_ends(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = buffer_to_strings(data, piece_offsets).dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, offsets)
        ]
        return (
            np.insert(encoded.flatten().to_numpy(), token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))

        batch_bounds = chunk_bounds(
            pc.binary_length(uncached).to_numpy(), _BYTES_PER_CALL
        )
        encode = self._encode_joined if self._cuts_words else self._encode_each
        ids = pa.concat_arrays(
            [self._ids, *(encode(uncached[start:end]) for start, end in batch_bounds)]
        )
        if len(self._pieces) < _PIECE_CACHE_SIZE:
            self._ids, self._pieces = ids, pa.concat_arrays([self._pieces, uncached])
        return ids.take(cache_indices)

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces concatenated at word boundaries to reduce per-string tokenizer overhead."""
        data, offsets = strings_to_buffer(pieces)
        is_split = ~np.isin(offsets, _find_word_ends(data), kind="table")
        is_split[::_PIECES_PER_STRING] = True
        ids = self._encode_each(buffer_to_strings(data, offsets[is_split])).flatten()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never span a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(token.content.split() == [token.content] for token in added_tokens)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a known non-whitespace character."""
    separators = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev1 = data[separators - 1]
    prev2 = data[separators - 2]
    prev3 = data[separators - 3]
    # In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_word_end = (prev1 > 0x20) & (prev1 < 0x7F)
    is_word_end |= (prev2 > 0xC2) & (prev2 < 0xE0)
    is_word_end |= (prev3 == 0xE0) | (prev3 > 0xE3) & (prev3 < 0xF0)
    return separators[is_word_end]
