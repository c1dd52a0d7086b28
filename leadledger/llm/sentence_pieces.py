"""SentencePiece encoding and decoding of full texts, matching the output of the `sentencepiece` library.

Texts are split at boundaries that no vocabulary piece can span. The uncached segments in each batch are matched against
the vocabulary together, using a single suffix array (see `piece_lattice`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    slice_by_budget,
    text_buffers,
)
from leadledger.llm.columns import clean_text, with_struct_fields
from leadledger.llm.piece_lattice import PieceLattice
from leadledger.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    Piece,
    PieceModel,
    read_piece_model,
)
from leadledger.llm.segments import BATCH_BYTES, LATIN_LETTERS, SegmentEncoder
from leadledger.operators.arrow_tasks import arrow_udf, ship_package

DECODE_BATCH_IDS = 250_000

_LETTER_AND_PUNCTUATION = re.compile(f"[{LATIN_LETTERS}][.,]")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))


class PieceCodec:
    """Encodes and decodes Arrow arrays. Only the model is pickled; each worker builds its lookup tables lazily."""

    def __init__(self, model: PieceModel):
        self._model = model

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        vocab = [
            piece.text for piece in self._model.pieces if piece.kind == PieceType.NORMAL
        ]
        at_space = SPACE_MARK in vocab and not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in vocab
        )
        # Without byte fallback, a newline could be part of a run of unknown characters that encodes as one piece.
        at_newline = self._model.byte_fallback and not any(
            "\n" in text for text in vocab
        )
        at_punct = {".", ","} <= set(vocab) and not any(
            map(_LETTER_AND_PUNCTUATION.search, vocab)
        )
        return SegmentEncoder(
            PieceLattice(self._model).encode,
            b" " * at_space + b"\n" * at_newline + b".," * at_punct,
        )

    def _surface(self, piece: Piece, is_first: bool) -> bytes:
        if piece.kind == PieceType.BYTE:
            return bytes([piece.byte])
        if piece.kind != PieceType.NORMAL:
            return (
                self._model.unknown_surface.encode()
                if piece.kind == PieceType.UNKNOWN
                else b""
            )
        strip_prefix = is_first and (
            self._model.dummy_prefix or self._model.collapse_spaces
        )
        return (
            (piece.text.removeprefix(SPACE_MARK) if strip_prefix else piece.text)
            .replace(SPACE_MARK, " ")
            .encode()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes for all pieces, followed by their start-of-text variants."""
        surfaces = [
            self._surface(piece, is_first)
            for is_first in (False, True)
            for piece in self._model.pieces
        ]
        return pa.array(surfaces, pa.large_binary())

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self._model.pieces], np.int8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._model.collapse_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return self._encoder.lists(texts)

    def _decode_batch(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = int(np.argmax(self._kinds == PieceType.UNKNOWN))
        vocab_size = len(self._kinds)
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)

        non_control_indices = np.flatnonzero(
            np.append(self._kinds[ids] != PieceType.CONTROL, True)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += vocab_size
        data, byte_offsets = text_buffers(self._surfaces.take(ids))
        texts = [
            _decode_utf8(raw)
            for raw in binary_array(data, byte_offsets[offsets]).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_budget(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), DECODE_BATCH_IDS
        )
        return pa.chunked_array(
            [self._decode_batch(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    def encode_and_check(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield piece IDs and round-trip flags in chunks to limit memory use on large batches."""
        for chunk in slice_by_budget(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
            ids = self.encode(texts[chunk])
            round_trip_ok = pc.equal(self.decode(ids), texts[chunk])
            yield pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["piece_ids", "round_trip"]
            )


def encode_pieces(
    docs: DataFrame, model_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Encode each row's full text with SentencePiece, without a shuffle.

    Adds or replaces these columns:
        piece_ids: Piece IDs, without BOS or EOS. Null text is treated as empty and produces an empty list.
        round_trip: Whether the IDs decode to the original text. With byte fallback enabled and spaces preserved, this
            is false only for text containing U+2581, which SentencePiece treats as a space.

    Duplicate rows produce identical results. When merge scores tie, the leftmost merge is applied first.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(read_piece_model(model_file))
    )
    ship_package(docs.sparkSession)

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from codec.value.encode_and_check(texts)

    return with_struct_fields(docs, encode_udf(clean_text(text_column)))


def decode_pieces(
    df: DataFrame, model_file: str, *, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each row's piece IDs without a shuffle, adding or replacing the `decoded` column.

    A null list decodes to null and an empty list to an empty string. Control IDs are skipped. Null or out-of-vocabulary
    IDs map to the unknown piece, and byte pieces that do not form valid UTF-8 decode to U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(
        PieceCodec(read_piece_model(model_file))
    )
    decode_udf = arrow_udf(
        df.sparkSession, lambda id_lists: codec.value.decode(id_lists), "string"
    )
    return df.withColumn("decoded", decode_udf(ids_column))
