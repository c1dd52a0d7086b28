"""Tokenizer files for the `tokenizers` library, read once and shipped to the executors with the job."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leadledger.llm.arrays import list_array, sizes_to_offsets
from leadledger.llm.segments import BATCH_BYTES, SegmentEncoder, segment_batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The library returns a large Encoding object per input, so limit the number of segments per call.
SEGMENTS_PER_CALL = 250

# Put every character class on both sides of every separator to detect where a tokenizer splits.
_PROBE_TOKENS = ("word", "Éa", "aé", "7", ".", "'s", "語", "\u0301")
_PROBE_SEPARATORS = (
    " ",
    "   ",
    "\n",
    "\n\n",
    " \n",
    "\n ",
    "\r\n",
    " \t",
    ".",
    ",",
    ", ",
    "...",
    ".\n",
)
_PROBE_TEXT = "".join(
    map("".join, product(_PROBE_TOKENS, _PROBE_SEPARATORS, _PROBE_TOKENS))
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def find_safe_separators(tokenizer: Tokenizer) -> bytes:
    """Return the separators (among space, newline, period and comma) before which the tokenizer already splits."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(token.rstrip for token in added_tokens):
        return b""
    added_token_bytes = {
        byte for token in added_tokens for byte in token.content.encode()
    }

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    for separators in filter(added_token_bytes.isdisjoint, (b" \n.,", b" \n", b" ")):
        [(segments, _)] = segment_batches(
            pa.array([_PROBE_TEXT]), separators, BATCH_BYTES
        )
        if [
            word for segment in segments.to_pylist() for word in pre_tokenize(segment)
        ] == pre_tokenize(_PROBE_TEXT):
            return separators
    return b""


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the token ids with the end-of-word suffix. All false unless every byte has a suffixed token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask


def _chunk_segments(segments: list[str]) -> Iterator[list[str]]:
    return (
        segments[start : start + SEGMENTS_PER_CALL]
        for start in range(0, len(segments), SEGMENTS_PER_CALL)
    )


class _SegmentTokenizer:
    """A `Tokenizer` wrapper that encodes text segments split at safe boundaries."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.separators = find_safe_separators(self._tokenizer)
        self._gaps = set(filter(str.isspace, self.separators.decode()))
        self._ends_word = _end_of_word_mask(self._tokenizer)

    def lengths(self, segments: list[str]) -> pa.Array:
        batches = (
            self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in _chunk_segments(segments)
        )
        return pa.array(
            [len(encoding) for batch in batches for encoding in batch], pa.int32()
        )

    def _ids_by_offsets(self, segments: list[str]) -> pa.ListArray:
        """Concatenate segments at safe boundaries to reduce per-input overhead, encode, and split the ids by offset."""
        pairs = enumerate(pairwise(["\0", *segments]))
        group_starts = [
            i
            for i, (left, right) in pairs
            if not (left[-1].isalpha() and right[0] in self._gaps)
        ]
        texts = [
            "".join(segments[start:end])
            for start, end in pairwise([*group_starts, len(segments)])
        ]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)

        segment_offsets = sizes_to_offsets(np.fromiter(map(len, segments), np.int64))
        token_starts = np.array(
            [start for encoding in encodings for start, _ in encoding.offsets], np.int64
        )
        token_starts += np.repeat(
            segment_offsets[group_starts], [len(encoding) for encoding in encodings]
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return list_array(ids, np.searchsorted(token_starts, segment_offsets))

    def _ids_by_word_ends(self, words: list[str]) -> pa.ListArray:
        """Encode one-word segments, splitting at end-of-word tokens. Fall back to slower offsets if counts differ."""
        [encoding] = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._ids_by_offsets(words)
        )

    def ids(self, segments: list[str]) -> pa.Array:
        word_separators = self._gaps if self._ends_word.any() else ()
        is_word = np.array(
            [
                segment[0] in word_separators and segment[1:].isalpha()
                for segment in segments
            ],
            bool,
        )
        word_chunks, other_chunks = (
            _chunk_segments(list(compress(segments, mask.tolist())))
            for mask in (is_word, ~is_word)
        )
        id_chunks = [
            *map(self._ids_by_word_ends, word_chunks),
            *map(self._ids_by_offsets, other_chunks),
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(indices)
        )


class TokenizerFile:
    """A tokenizer that never truncates, pads or adds special tokens. Special tokens in the input map to their own ids.

    Only the file contents are pickled. Each Python worker builds the tokenizer lazily and caches it for the job.
    The cached objects form no reference cycle with this one, so they are freed as soon as the worker switches jobs.
    """

    def __init__(self, path: str, batch_bytes: int = BATCH_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._batch_bytes = batch_bytes

    @cached_property
    def _tokenizer(self) -> _SegmentTokenizer:
        return _SegmentTokenizer(self._definition)

    @cached_property
    def _counter(self) -> SegmentEncoder:
        return SegmentEncoder(
            self._tokenizer.lengths, self._tokenizer.separators, self._batch_bytes
        )

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        return SegmentEncoder(
            self._tokenizer.ids, self._tokenizer.separators, self._batch_bytes
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text without materializing token ids in Python."""
        return self._counter.totals(texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._encoder.lists(texts)
