import random

import pytest

from leadledger.llm import queries
from leadledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import random_words, table
from tests.support import assert_same_rows, collect_sorted_rows


def deduplicate_lines_brute_force(rows, min_lines, min_chars):
    """Deduplicate lines by checking every span of up to 12 non-blank lines against all spans that start earlier."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        non_blank = [
            (idx, line.strip(" \t\r"))
            for idx, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + 12, len(non_blank)) + 1):
                indices, span = zip(*non_blank[start:end])
                if span in seen and (
                    len(span) >= min_lines or sum(map(len, span)) >= min_chars
                ):
                    duplicate_indices.update(
                        range(indices[0], indices[-1] + 1) if min_lines > 1 else indices
                    )
                seen.add(span)
        yield doc_id, "\n".join(
            line for idx, line in enumerate(lines) if idx not in duplicate_indices
        ), len(duplicate_indices)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 20), (5, 35)])
def test_random_documents_match_brute_force(
    spark, like_a_cluster, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "menu",
        "menu",
        "menu",
        " menu\r",
        "a line of some length",
        *random_words(rng, 5),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in rng.sample(range(999), 150)
    ]
    actual = remove_repeated_lines(
        table(spark, rows), min_lines=min_lines, min_chars=min_chars
    )
    assert collect_sorted_rows(actual) == list(
        deduplicate_lines_brute_force(rows, min_lines, min_chars)
    )


def test_matches_hand_computed_results(spark):
    paragraph = " ".join(random_words(random.Random(1), 51))
    cases = [
        (1, f"a\nb\nc\nd\n{paragraph}", f"a\nb\nc\nd\n{paragraph}", 0),
        (2, "own\nb\n\n c\r\nd\nend\n", "own\nend\n", 4),
        (3, "a\nb\nx\nc\nd", "a\nb\nx\nc\nd", 0),
        (4, f"before\n{paragraph}\nafter", "before\nafter", 1),
        (5, f"other\nd\n{paragraph}", "other", 2),
        (6, "a\nb\nc", "", 3),
        (7, "z\nz\nz\nz\nz", "z", 4),
        (8, None, None, 0),
        (9, "", "", 0),
        (10, "\n\n\n\n\n", "\n\n\n\n\n", 0),
        (11, "p\nq\nr", "p\nq\nr", 0),
        (11, "p\nq\nr", "p\nq\nr", 0),
        (11, "s\na\nb\nc", "s", 3),
        (None, "p\nq\nr\nt", "t", 3),
    ]
    schema = (
        "doc_id long, text string, lines_removed string, row string, doc_hash string"
    )
    docs = table(
        spark,
        [(doc_id, text, "old", "own", None) for doc_id, text, *_ in cases],
        schema,
    )
    expected = [
        (doc_id, text, removed, "own", None) for doc_id, _, text, removed in cases
    ]
    assert_same_rows(remove_repeated_lines(docs).collect(), expected)
    assert remove_repeated_lines(docs.limit(0)).collect() == []


def test_deduplicates_very_long_documents(spark):
    lines = [f"line {idx}" for idx in range(90_000)]
    docs = table(
        spark, [(1, "\n".join(lines[:60_000])), (2, "\n".join(lines[30_000:]))]
    )
    expected = [
        (1, "\n".join(lines[:60_000]), 0),
        (2, "\n".join(lines[60_000:]), 30_000),
    ]
    assert collect_sorted_rows(remove_repeated_lines(docs)) == expected


def test_sample_data_matches_brute_force(spark, sample_dir, sample_documents):
    expected = list(
        deduplicate_lines_brute_force(
            [(doc["doc_id"], doc["text"]) for doc in sample_documents], 3, 200
        )
    )
    assert (
        collect_sorted_rows(queries.documents_without_repeated_lines(spark, sample_dir))
        == expected
    )
