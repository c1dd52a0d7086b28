import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from leadledger.llm import queries
from leadledger.llm.language_id import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from leadledger.llm.scripts import find_words
from leadledger.sources.tables import read_table
from tests.llm.corpus import random_words, table
from tests.support import collect_sorted_rows

# Three synthetic languages: two in the Latin script with overlapping alphabets, and one in Cyrillic.
ALPHABETS = {"aa": "aeklmnst", "bb": "aoubdgrz", "cc": "абвгдежз"}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, num_words, seed=0):
    return " ".join(random_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 200, seed), language)
        for language in ALPHABETS
        for seed in range(10, 30)
    ]
    edge_cases = [
        (generate_text("aa", 5), "aa"),
        (None, "dd"),
        ("no label", None),
        ("", "aa"),
        ("not known", "und"),
    ]
    return train_language_model(table(spark, rows + edge_cases, LABELLED_SCHEMA))


def test_viterbi_finds_highest_scoring_path():
    lengths = np.array([3, 0, 6, 1, 6, 0, 5])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum())).astype(np.float32)
    scores[0, ::4] = -np.inf
    labels = viterbi_decode(scores, lengths, 0.7)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        path_scores = {
            path: sum(scores[path, range(start, end)])
            - 0.7 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        assert path_scores[tuple(labels[start:end])] == pytest.approx(
            max(path_scores.values())
        )


def test_find_words_splits_on_script_and_keeps_combining_marks():
    texts = ["Café 42abcабв", "", "́́ हिन्दी", "CAFÉ"]
    words = find_words(texts)
    actual = [
        texts[idx][start : start + length]
        for idx, start, length in zip(words.text, words.start, words.length)
    ]
    assert actual == ["Café", "abc", "абв", "हिन्दी", "CAFÉ"]
    assert words.spelling[0] == words.spelling[-1]


def test_spans_split_on_language_change_but_ignore_single_loanword(spark, model):
    first = generate_text("aa", 30)
    second = generate_text("bb", 60)
    third = generate_text("cc", 1)
    texts = [f"{first} {second}, {third}", f"{first} dogu {first}"]
    mixed_doc, loanword_doc = (
        identify_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        (mixed_doc.text[span.start : span.end], span.lang) for span in mixed_doc.spans
    ]
    assert spans == [(first, "aa"), (second, "bb"), (third, "cc")]
    assert mixed_doc.lang_pred == "bb" and 0.55 < mixed_doc.score < 0.75
    assert [span.lang for span in loanword_doc.spans] == [
        "aa"
    ] and loanword_doc.score > 0.9


def test_handles_edge_case_texts(spark, model, like_a_cluster):
    long_mixed_text = f"{generate_text('aa', 10_000)} {generate_text('bb', 20_000)}"
    texts = [None, "", "12 + 3 = 15 !", "́", "日本語", "ж", "ж", long_mixed_text]
    docs = table(
        spark,
        [(*row, "old") for row in enumerate(texts)],
        "row long, text string, score string",
    )
    actual = collect_sorted_rows(
        identify_languages(docs, model), "row", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1:] for row in actual[:-1]] == [("und", 0.0)] * 4 + [
        ("aa", 0.0),
        ("cc", 1.0),
        ("cc", 1.0),
    ]
    assert actual[-1][1] == "bb"
    assert collect_sorted_rows(
        filter_by_language_score(docs, model), "row", "score"
    ) == [(5, "old"), (6, "old"), (7, "old")]


def test_training_and_prediction_handle_empty_input(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert collect_sorted_rows(
        identify_languages(table(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_held_out_accuracy_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in sample_documents
        if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(list(true_labels)), "wrong").otherwise(
        col("lang")
    )
    read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert (
        len(predictions) == len(sample_documents)
        and held_out.keys() == true_labels.keys()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([held_out[doc_id] == lang for doc_id, lang in true_labels.items()])
        >= 0.97
    )
