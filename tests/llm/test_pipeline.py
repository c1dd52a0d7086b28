import random

import corpus_pipeline
from leadledger.sources.tables import store_table
from tests.llm.corpus import random_words, table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, epoch string"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)

    def make_paragraph(lang, num_words=60):
        return " ".join(
            random_words(rng, num_words, {"en": "aeklmnst", "de": "aoubdgrz"}[lang])
        )

    # Synthetic documents, with one test case targeting each stage.
    texts = {
        doc_id: (f"{make_paragraph(lang)}\n{make_paragraph(lang)}", lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    }
    unique_line = make_paragraph("en")
    long_line = make_paragraph("en", 2_000)
    texts |= {
        50: (None, "en"),
        51: ("12345 ---", None),
        52: texts[0],
        53: (f"{unique_line}\n{texts[2][0]}", None),
        54: (long_line, "en"),
        55: (f"{long_line} tales", "en"),
    }
    rows = [
        (doc_id, text, lang, None, text and len(text), "own")
        for doc_id, (text, lang) in texts.items()
    ]
    docs = table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        docs = store_table(stage(spark, docs, str(tmp_path)), str(tmp_path), name)
        results.append(docs.collect())
    lang_filtered, line_deduped, doc_deduped, mixed, encoded = (
        sorted(row.doc_id for row in result) for result in results
    )

    assert lang_filtered == sorted([*range(40), 1, 52, 53, 54, 55])
    assert line_deduped == sorted([*range(40), 1, 53, 54, 55])
    assert (53, unique_line, None, None, len(unique_line), "own") in results[1]
    assert doc_deduped == [*range(40), 53, 54]
    assert set(results[3]) < set(results[2]) and len(set(mixed)) < len(mixed)
    assert encoded == mixed and all(
        row.round_trip and row.n_pieces > 0 for row in results[4]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    store_table(table(spark, [], DOCUMENTS_SCHEMA), str(tmp_path), "documents")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
