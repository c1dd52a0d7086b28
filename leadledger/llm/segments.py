"""Tokenize texts of any length in evenly sized batches, caching the encoding of each distinct word.

Most tokenizers never merge a word with the whitespace or punctuation that follows it. Splitting at these boundaries is
safe: concatenating the segments' tokens gives the same result as tokenizing the full text. A batch can therefore end in
the middle of a long text, and repeated segments can be served from a cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadledger.llm.arrays import (
    binary_array,
    list_array,
    list_buffers,
    sizes_to_offsets,
    text_buffers,
)

BATCH_BYTES = 4 << 20
REMEMBERED_BYTES = 40 << 20

# Unicode whitespace plus the SentencePiece space marker. A token may span a run of these.
_WHITESPACE_CHARS = [*(chr(code) for code in range(0x3001) if chr(code).isspace()), "▁"]
# Letters through Latin Extended-B. Each is at most two bytes in UTF-8, so a two-byte lookbehind identifies it.
# Excludes letters that a normalizer may decompose into a letter and a combining mark, such as U+0130.
LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x250))
    if letter.isalpha() and normalize("NFKC", letter.lower()).isalpha()
)


def _build_suffix_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of whether the two UTF-8 bytes before a position may end one of `characters`."""
    mask = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        mask[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return mask


_AFTER_NON_WHITESPACE = ~_build_suffix_mask(_WHITESPACE_CHARS)
_AFTER_LATIN_LETTER = _build_suffix_mask(LATIN_LETTERS)


def segment_batches(
    texts: pa.Array, separators: bytes, batch_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts before whitespace separators that follow non-whitespace, and others that follow a Latin letter.

    Yields about `batch_bytes` of segments at a time, with each text's segment offsets within the batch. A span with
    no safe boundary is never split, regardless of its length.
    """
    data, text_offsets = text_buffers(texts)
    consumed = 0
    for start in range(0, len(data), batch_bytes):
        window = data[start : start + batch_bytes]
        is_split = np.zeros(len(window) + 1, bool)
        for separator in separators:
            matches = np.flatnonzero(window == separator)
            is_safe = (
                _AFTER_NON_WHITESPACE
                if chr(separator).isspace()
                else _AFTER_LATIN_LETTER
            )
            is_split[matches] = is_safe[
                data.take(matches + start - 2, mode="clip"), data[matches + start - 1]
            ]
        is_split[
            text_offsets[
                (text_offsets >= start) & (text_offsets <= start + len(window))
            ]
            - start
        ] = True
        split_points = np.flatnonzero(is_split) + start
        boundaries = np.concatenate([[consumed], split_points[split_points > consumed]])
        if len(boundaries) > 1:
            yield binary_array(data, boundaries).view(
                pa.large_string()
            ), np.searchsorted(boundaries[:-1], text_offsets)
            consumed = boundaries[-1]


class SegmentEncoder:
    """Encodes full texts segment by segment, using a size-limited cache.

    Args:
        encode: Returns one value per segment: a token count for `totals`, or a list of token IDs for `lists`.
        separators: ASCII characters before which the encoding allows a split.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.Array],
        separators: bytes,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._encode = encode
        self._separators = separators
        self._batch_bytes = batch_bytes
        self._segments = pa.array([], pa.large_string())
        self._values = encode([])

    def _values_of(self, segments: pa.Array) -> pa.Array:
        encoded = segments.dictionary_encode()
        cache_hits = pc.index_in(self._segments, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()

        is_miss = cache_indices < 0
        cache_misses = encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] = np.arange(len(cache_misses)) + len(self._segments)
        keys = pa.concat_arrays([self._segments, cache_misses])
        values = pa.concat_arrays(
            [
                self._values,
                self._encode(cache_misses.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        # Frequent words appear early, so skipping new entries once the cache is full costs little.
        if keys.nbytes + values.nbytes <= REMEMBERED_BYTES:
            self._segments, self._values = keys, values
        return values.take(cache_indices).take(encoded.indices)

    def totals(self, texts: pa.Array) -> pa.Array:
        """Sum the segment token counts for each text."""
        totals = np.zeros(len(texts), np.int64)
        for segments, offsets in segment_batches(
            texts, self._separators, self._batch_bytes
        ):
            totals += np.diff(
                sizes_to_offsets(self._values_of(segments).to_numpy())[offsets]
            )
        return pa.array(totals)

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the segment token IDs for each text."""
        chunks = [np.empty(0, np.int32)]
        sizes = np.zeros(len(texts), np.int64)
        for segments, offsets in segment_batches(
            texts, self._separators, self._batch_bytes
        ):
            ids, id_offsets = list_buffers(self._values_of(segments))
            chunks.append(ids)
            sizes += np.diff(id_offsets[offsets])
        return list_array(np.concatenate(chunks), sizes_to_offsets(sizes))
