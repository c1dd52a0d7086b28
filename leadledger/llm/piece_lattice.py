"""Batch SentencePiece tokenization by finding a path through the lattice of piece occurrences.

The batch is concatenated and indexed with a suffix array, which is searched for every piece in the vocabulary. Each
occurrence is an edge from its start to its end. Edges are relaxed in position order, recording at each position the
last piece on the best path to it.

For a unigram model, the best path has the highest total score. BPE scores are only merge ranks, so summing them would
not reproduce BPE tokenization. Instead, BPE yields the unique path on which no adjacent pieces would merge across
their boundary (Berglund and van der Merwe, NCMA 2023), and edges are relaxed using that check.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from leadledger.llm.arrays import list_array, sizes_to_offsets, slice_by_budget
from leadledger.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from leadledger.llm.suffix_array import find_occurrences

INDEXED_CHARACTERS = 120_000
PAIR_CACHE_SIZE = 200_000
# Subtracted from a unigram model's minimum piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# Sentinel for a character not covered by any piece, such as the separator between segments.
_NO_PIECE = -1

Edges = Iterable[tuple[int, int, int]]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _MergeOrder:
    """Checks which pieces can be adjacent in a BPE tokenization."""

    def __init__(self, texts: list[str], scores: dict[str, float]):
        self._texts, self._scores = texts, scores
        self._history = cache(self._merge)
        self.can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _merge(self, piece: int) -> list[tuple[float, str, str]] | None:
        """Return (merge score, first part, last part) before each merge step, or None if BPE cannot form the piece."""
        parts, steps = list(self._texts[piece]), []
        while True:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -inf:
                return steps if len(parts) == 1 else None
            merge_idx = scores.index(best_score)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if right_history is None or left == _NO_PIECE:
            return right_history is not None
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1


class PieceLattice:
    """Encodes segments of normalized text independently."""

    def __init__(self, model: PieceModel):
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        alphabet = "".join(sorted({SPACE_MARK, *"".join(ids)}))
        texts = [*ids, *(character for character in alphabet if character not in ids)]

        self._symbol_of = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbol_of[_code_points(alphabet)] = np.arange(1, len(alphabet) + 1)
        lengths = np.array([len(text) for text in texts])
        self._patterns = np.zeros((len(texts), lengths.max()), np.int32)
        self._patterns[np.arange(lengths.max()) < lengths[:, None]] = self._symbol_of[
            _code_points("".join(texts))
        ]

        # The lengths, ids and scores each have an extra trailing entry for `_NO_PIECE`.
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._lengths = np.append(lengths, 1)
        self._ids = np.array(
            [*(ids.get(text, _NO_PIECE) for text in texts), _NO_PIECE], np.int32
        )
        self._scores = [
            *(scores.get(text, unknown_score) for text in texts),
            unknown_score,
        ]

        self._model = model
        self._merges = _MergeOrder(texts, scores)
        self._unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )
        byte_ids = {
            piece.byte: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._byte_ids = np.array(
            [byte_ids.get(byte, self._unknown_id) for byte in range(256)], np.int32
        )

    def _edges(self, symbols: np.ndarray) -> Edges:
        """Return (start, end, piece) for every occurrence, sorted by end and then by start."""
        pieces, starts = find_occurrences(symbols, self._patterns)
        ends = starts + self._lengths[pieces]
        order = np.argsort(ends * len(symbols) + starts)
        return zip(
            memoryview(starts[order]),
            memoryview(ends[order]),
            memoryview(pieces[order]),
        )

    def _relax_by_merges(self, edges: Edges, num_symbols: int) -> list[int]:
        last_piece = [_NO_PIECE] * (num_symbols + 1)
        can_follow = self._merges.can_follow
        for start, end, piece in edges:
            if last_piece[end] == _NO_PIECE and can_follow(last_piece[start], piece):
                last_piece[end] = piece
        return last_piece

    def _relax_by_scores(self, edges: Edges, num_symbols: int) -> list[int]:
        """Run the Viterbi forward pass. Scores reset to 0 after a character with no piece, since all paths cross it."""
        last_piece = [_NO_PIECE] * (num_symbols + 1)
        path_scores = [0.0] * (num_symbols + 1)
        for start, end, piece in edges:
            score = path_scores[start] + self._scores[piece]
            if last_piece[end] == _NO_PIECE or score > path_scores[end]:
                last_piece[end], path_scores[end] = piece, score
        return last_piece

    def _best_path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the best path and the index of each piece's last symbol."""
        relax = self._relax_by_merges if self._model.is_bpe else self._relax_by_scores
        last_piece = relax(self._edges(symbols), len(symbols))
        lengths = self._lengths.tolist()
        ends, end = [], len(symbols)
        while end:
            ends.append(end)
            end -= lengths[last_piece[end]]
        ends.reverse()
        return self._ids[[last_piece[end] for end in ends]], np.array(ends) - 1

    def _encode_batch(self, segments: list[str]) -> pa.ListArray:
        code_points = _code_points("\0".join([*segments, ""]).replace(" ", SPACE_MARK))
        separator_positions = (
            sizes_to_offsets(np.array([len(segment) + 1 for segment in segments]))[1:]
            - 1
        )
        symbols = self._symbol_of[code_points]
        symbols[separator_positions] = 0
        ids, end_positions = self._best_path(symbols)

        separator_token_idx = np.searchsorted(end_positions, separator_positions)
        is_unknown = ids == _NO_PIECE
        token_counts = np.ones(len(ids), np.int64)
        is_unknown[separator_token_idx], token_counts[separator_token_idx] = False, 0
        if self._model.byte_fallback:
            unknown_bytes = [
                chr(code_point).encode()
                for code_point in code_points[end_positions[is_unknown]].tolist()
            ]
            token_counts[is_unknown] = [len(char_bytes) for char_bytes in unknown_bytes]
            fallback_ids = self._byte_ids[
                np.frombuffer(b"".join(unknown_bytes), np.uint8)
            ]
        else:
            token_counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            fallback_ids = self._unknown_id
        ids = np.repeat(ids, token_counts)
        ids[ids == _NO_PIECE] = fallback_ids
        return list_array(
            ids,
            sizes_to_offsets(token_counts)[
                np.concatenate([[0], separator_token_idx + 1])
            ],
        )

    def encode(self, segments: list[str]) -> pa.ListArray:
        """Return the token ids for each segment."""
        chunks = slice_by_budget(
            np.array([len(segment) + 1 for segment in segments]), INDEXED_CHARACTERS
        )
        encoded = [self._encode_batch(segments[chunk]) for chunk in chunks]
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
