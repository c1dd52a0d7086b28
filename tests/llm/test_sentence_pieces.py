"""Test encoding and decoding against the sentencepiece library as the reference implementation."""

import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from leadledger.llm import queries
from leadledger.llm.piece_model import read_piece_model
from leadledger.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from leadledger.llm.suffix_array import find_occurrences
from leadledger.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_texts_strategy, table
from tests.support import collect_sorted_rows

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)


@cache
def both(path):
    return PieceCodec(read_piece_model(path)), SentencePieceProcessor(model_file=path)


def write_model(path, scores, algorithm, collapse_spaces=False):
    """Write a model file with a synthetic vocabulary and no byte fallback, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(
            [
                *pieces,
                encode_field(2, bytes([0x18, algorithm])),
                encode_field(3, bytes([0x20, collapse_spaces])),
            ]
        )
    )
    return str(path)


@pytest.mark.parametrize("alphabet", [(0, 1, 2), (5, 70_000)])
def test_suffix_array_finds_all_occurrences(alphabet):
    rng = random.Random(2)
    symbols = rng.choices(alphabet, k=400)
    patterns = [rng.choices(alphabet[-2:], k=rng.randint(1, 9)) for _ in range(80)] + [
        symbols[-1:] * 2
    ]
    patterns = [pattern for pattern in patterns if 0 not in pattern]
    padded = np.array([pattern + [0] * (9 - len(pattern)) for pattern in patterns])
    expected = [
        (pattern_idx, start)
        for pattern_idx, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(zip(*find_occurrences(np.array(symbols), padded))) == expected


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(texts=edge_case_texts_strategy)
def test_edge_case_texts_match_reference(texts):
    codec, reference = both(MODEL_PATH)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_full_vocabulary_and_repeated_characters_match_reference():
    codec, reference = both(MODEL_PATH)
    pieces = [
        reference.id_to_piece(piece_id)
        for piece_id in random.Random(3).sample(range(259, 32_000), 31_741)
    ]
    texts = ["".join(pieces[start : start + 7]) for start in range(0, len(pieces), 7)]
    texts += [
        f"x{character * length}y" for character in " -=.*a0" for length in range(70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_decoding_random_ids_matches_reference():
    codec, reference = both(MODEL_PATH)
    rng = random.Random(4)
    id_lists = [
        [1, *rng.choices([0, *range(3, 400), 28_705], k=rng.randint(0, 8)), 2]
        for _ in range(2_000)
    ]
    assert codec.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(id_lists)


@pytest.mark.parametrize("algorithm", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("collapse_spaces", [False, True])
def test_vocabulary_with_unsorted_scores_matches_reference(
    tmp_path, algorithm, collapse_spaces
):
    rng = random.Random(5)
    vocabulary = sorted(
        {
            *"ab▁",
            *("".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(90)),
        }
    )
    # Integer scores produce ties and sum without floating-point error.
    scores = {text: -rng.randint(1, 12) for text in vocabulary}
    codec, reference = both(
        write_model(tmp_path / "made_up.model", scores, algorithm, collapse_spaces)
    )
    texts = [
        "".join(rng.choices("aaabbbcc  ?", k=rng.randint(0, 40))) for _ in range(1_000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="whole words"):
        read_piece_model(
            write_model(tmp_path / "made_up.model", {"▁a": -1}, algorithm=3)
        )


def test_handles_edge_case_rows(spark):
    _, reference = both(MODEL_PATH)
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "ab" * 150_000,
        "longer than one batch " * 200_000,
        "after it",
    ]
    docs = table(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id long, text string, piece_ids string",
    )
    rows = decode_pieces(
        encode_pieces(docs.coalesce(1), MODEL_PATH), MODEL_PATH
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.piece_ids == reference.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert row.round_trip == ("▁" not in (row.text or ""))
    assert encode_pieces(table(spark, []), MODEL_PATH).collect() == []


def test_decodes_edge_case_ids(spark):
    ids_df = table(
        spark,
        enumerate([None, [], [None], [-1, 99_999], [1, 2]]),
        "row int, piece_ids array<long>",
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            decode_pieces(ids_df, MODEL_PATH), "row", "decoded"
        )
    ]
    assert decoded == [None, "", " ⁇ ", " ⁇  ⁇ ", ""]


def test_sample_data_matches_reference(spark, sample_dir, sample_documents):
    encoded = zip(
        sample_documents,
        both(MODEL_PATH)[1].encode([doc["text"] for doc in sample_documents]),
    )
    expected = [(doc["doc_id"], len(ids), ids, True) for doc, ids in encoded]
    assert collect_sorted_rows(queries.document_pieces(spark, sample_dir)) == sorted(
        expected
    )
