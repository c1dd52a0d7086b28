"""Test token counts and token shards against the tokenizers library run on unsegmented texts."""

import struct
import weakref
import zlib
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from pyspark.errors import AnalysisException
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from leadledger.llm import queries, segments
from leadledger.llm.token_counts import count_tokens
from leadledger.llm.token_shards import (
    ShardLayout,
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from leadledger.llm.tokenizer_files import (
    TokenizerFile,
    find_safe_separators,
    tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_texts_strategy, table
from tests.support import collect_sorted_rows

BYTE_LEVEL = tokenizer_path(queries.COUNTING_TOKENIZER)
WORD_LEVEL = tokenizer_path(queries.STREAM_TOKENIZER)
load_reference_tokenizer = cache(Tokenizer.from_file)
own = cache(TokenizerFile)


def get_reference_token_ids(path, texts):
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(path).encode_batch(
            [text or "" for text in texts], False, False
        )
    ]


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL], ids=["bytes", "words"])
@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(texts=edge_case_texts_strategy)
def test_segmentation_preserves_tokens(path, texts):
    expected = get_reference_token_ids(path, texts)
    sliced = pa.array(["before", *texts])[1:]
    assert own(path, 11).encode(sliced).to_pylist() == expected
    assert own(path, 11).count(sliced).to_pylist() == [len(ids) for ids in expected]


def test_batch_byte_size_is_uniform_regardless_of_text_length():
    texts = ["short", "word " * 3_000, "", *["a b"] * 999]
    batches = [
        "".join(batch.to_pylist())
        for batch, _ in segments.segment_batches(pa.array(texts), b" ", 1_000)
    ]
    assert "".join(batches) == "".join(texts)
    assert all(995 <= len(batch) <= 1_005 for batch in batches[:-1])


def test_full_cache_does_not_change_tokens(monkeypatch, sample_documents):
    monkeypatch.setattr(segments, "REMEMBERED_BYTES", 20_000)
    texts = [doc["text"] for doc in sample_documents[:40]]
    assert TokenizerFile(WORD_LEVEL, 2_000).encode(
        pa.array(texts)
    ).to_pylist() == get_reference_token_ids(WORD_LEVEL, texts)


def test_tokenizer_has_no_reference_cycles_after_use():
    tokenizer = TokenizerFile(WORD_LEVEL)
    tokenizer.encode(pa.array(["some words"]))
    tokenizer.count(pa.array(["some words"]))
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None


def test_multi_token_word_does_not_shift_adjacent_tokens():
    # Lowercasing U+0130 (capital I with dot) produces a combining dot that is tokenized as a separate word.
    texts = ["in İzmir and Ankara", "from Ankara and", "to İzmir"]
    assert TokenizerFile(WORD_LEVEL).encode(
        pa.array(texts)
    ).to_pylist() == get_reference_token_ids(WORD_LEVEL, texts)


def test_safe_separators_match_tokenizer_boundaries():
    assert (
        find_safe_separators(load_reference_tokenizer(BYTE_LEVEL))
        == find_safe_separators(load_reference_tokenizer(WORD_LEVEL))
        == b" \n.,"
    )
    custom_tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    custom_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r" ?\w+| ?[^\s\w]+\n*|\s+"), "isolated"
    )
    assert find_safe_separators(custom_tokenizer) == b" "
    custom_tokenizer.normalizer = normalizers.Prepend("_")
    assert find_safe_separators(custom_tokenizer) == b""


def test_token_counts_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = table(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id long, text string, n_tokens string",
    )
    expected = [
        (len((text or "").encode()), len(ids))
        for text, ids in zip(texts, get_reference_token_ids(BYTE_LEVEL, texts))
    ]
    assert collect_sorted_rows(
        count_tokens(docs_df, BYTE_LEVEL, batch_bytes=4_096), "n_bytes", "n_tokens"
    ) == sorted(expected)
    assert count_tokens(table(spark, []), BYTE_LEVEL).collect() == []


def test_token_counts_match_reference_on_sample_data(
    spark, sample_dir, sample_documents
):
    encoded = zip(
        sample_documents,
        get_reference_token_ids(BYTE_LEVEL, [doc["text"] for doc in sample_documents]),
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        for doc, ids in encoded
    ]
    assert collect_sorted_rows(
        queries.document_token_counts(spark, sample_dir)
    ) == sorted(expected)


def test_token_stream_matches_reference_on_sample_data(
    spark, sample_dir, sample_documents
):
    docs = sorted(sample_documents, key=lambda doc: doc["doc_id"])
    sequences = [
        [*ids, 2]
        for ids in get_reference_token_ids(WORD_LEVEL, [doc["text"] for doc in docs])
    ]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, ids, start in zip(
            docs, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert collect_sorted_rows(queries.token_stream(spark, sample_dir)) == expected


def test_token_stream_handles_edge_cases(spark, tmp_path, like_a_cluster):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    docs_df = table(
        spark,
        [(*row, "own") for row in reversed(rows)],
        "doc_id long, text string, shard string",
    )
    write_token_shards(docs_df, str(tmp_path), WORD_LEVEL, 2, metadata=["shard"])
    stored_rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    sequences = [
        [*ids, 2]
        for ids in get_reference_token_ids(WORD_LEVEL, [text for _, text in rows])
    ]
    assert [(row.doc_id, row.metadata.shard) for row in stored_rows] == [
        (doc_id, "own") for doc_id, _ in rows
    ]
    assert [(row.token_ids, row.start) for row in stored_rows] == list(
        zip(sequences, accumulate(map(len, sequences), initial=0))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs_df, str(tmp_path), WORD_LEVEL, 2)


def test_token_stream_handles_empty_input(spark, tmp_path):
    assert (
        write_token_shards(table(spark, []), str(tmp_path), WORD_LEVEL, 2).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 10).collect() == []


@pytest.mark.parametrize(
    ("encoding", "on_disk"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_and_selective_reads(
    spark, tmp_path, sample_documents, encoding, on_disk
):
    texts = [doc["text"] for doc in sample_documents[:150]]
    output_dir = str(tmp_path)
    layout = ShardLayout(
        encoding, row_group_bytes=40_000, page_bytes=16_000, page_rows=4
    )
    write_token_shards(
        table(spark, enumerate(texts)),
        output_dir,
        WORD_LEVEL,
        2,
        layout=layout,
        shards=2,
    )

    footers = [
        pq.read_metadata(path)
        for path in (tmp_path / "tokens.parquet").glob("*.parquet")
    ]
    assert len(footers) == 2 and all(footer.num_row_groups > 1 for footer in footers)
    chunk = footers[0].row_group(0).column(footers[0].num_columns - 1)
    assert chunk.path_in_schema.startswith("token_ids") and on_disk in chunk.encodings
    assert chunk.has_offset_index and footers[0].row_group(0).column(0).has_column_index

    stream = [
        token
        for ids in get_reference_token_ids(WORD_LEVEL, texts)
        for token in (*ids, 2)
    ]
    for start, end in [
        (5, 6),
        (len(stream) // 4, len(stream) - 999),
        (len(stream) - 3, len(stream) + 10),
    ]:
        rows = (
            read_token_range(spark, output_dir, start, end).orderBy("start").collect()
        )
        assert [token for row in rows for token in row.token_ids] == stream[start:end]

    lengths_df = (
        read_token_shards(spark, output_dir)
        .filter("doc_id = 7")
        .select("start", "n_tokens")
    )
    plan = lengths_df._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan and "EqualTo(doc_id,7)" in plan
