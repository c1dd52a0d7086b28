"""Vectorized word segmentation. A word is a run of letters in one Unicode script, including combining marks."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from leadledger.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    run_offsets,
    text_buffers,
)

# Unicode blocks per script, as inclusive code point ranges. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Thaana": [(0x0780, 0x07BF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, COMBINING_MARK, OTHER_SCRIPT = range(3)
SCRIPT_NUMBERS = {
    name: script_id
    for script_id, name in enumerate(SCRIPT_RANGES, start=OTHER_SCRIPT + 1)
}
SCRIPT_COUNT = max(SCRIPT_NUMBERS.values()) + 1

# Only the first two Unicode planes contain cased letters or combining marks that affect spelling.
_CODE_POINT_LIMIT = 0x20000


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the script ID and lowercase lookup tables, indexed by code point."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    scripts = np.full(len(lowercase), OTHER_SCRIPT, np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPT_NUMBERS[name]
    scripts[~np.char.isalpha(lowercase.view("U1"))] = NO_LETTER
    scripts[
        [
            code
            for code in range(_CODE_POINT_LIMIT)
            if unicodedata.category(chr(code))[0] == "M"
        ]
    ] = COMBINING_MARK
    lowercase[:_CODE_POINT_LIMIT] = [
        ord(chr(code).lower()[0]) for code in range(_CODE_POINT_LIMIT)
    ]
    return scripts, lowercase


@dataclass(frozen=True)
class Vocabulary:
    """Distinct lowercase words, stored as a flat array of code points with word offsets."""

    letters: np.ndarray
    offsets: np.ndarray

    @property
    def scripts(self) -> np.ndarray:
        return _character_tables()[0][self.letters[self.offsets[:-1]]]


@dataclass(frozen=True)
class Words:
    """Word occurrences in reading order. `start` and `length` are in characters, within the text at index `text`."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    spelling: np.ndarray
    spellings: Vocabulary


def find_words(texts: list[str]) -> Words:
    script_table, lowercase_table = _character_tables()
    code_points = lowercase_table.take(
        np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), "<u4")
    )
    scripts = script_table.take(code_points)
    mark_indices = np.flatnonzero(scripts == COMBINING_MARK)
    base_indices = np.maximum.accumulate(
        np.where(scripts[mark_indices - 1] == COMBINING_MARK, 0, mark_indices - 1)
    )
    scripts[mark_indices] = scripts[base_indices]

    runs = run_offsets(scripts)
    is_word = scripts[runs[:-1]] != NO_LETTER
    starts = runs[:-1][is_word]
    lengths = np.diff(runs)[is_word]
    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )

    encoded = binary_array(
        code_points[scripts != NO_LETTER], sizes_to_offsets(lengths)
    ).dictionary_encode()
    letters, offsets = text_buffers(encoded.dictionary)
    vocabulary = Vocabulary(
        letters.view(code_points.dtype), offsets // code_points.itemsize
    )
    return Words(
        text_indices,
        starts - text_starts[text_indices],
        lengths,
        encoded.indices.to_numpy(),
        vocabulary,
    )
