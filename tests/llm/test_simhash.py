import random
import re
from itertools import combinations

import pytest
import xxhash

from leadledger.llm import queries
from leadledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    label_connected_components,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_fingerprints_brute_force(fingerprints, max_distance=4):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    return label_connected_components(len(fingerprints), edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "shard_bytes", "block_rows"),
    [(4, None, 512), (4, 3, 8), (4, 0, 100), (2, 2, 8), (7, 2, 200)],
)
def test_index_clusters_match_brute_force(
    spark, tmp_path, like_a_cluster, max_distance, shard_bytes, block_rows
):
    rng, fingerprints = random.Random(6), set()
    for changed_bytes in (
        *combinations(range(8), max_distance),
        *combinations(range(8), max_distance + 1),
    ):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes),
        }
    fingerprints = sorted(
        fingerprints
        | {base ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(120)}
    )

    nodes = table(
        spark, [(to_signed_int64(value),) for value in fingerprints], "node long"
    )
    edges = link_fingerprints(
        nodes,
        str(tmp_path),
        max_distance,
        shard_bytes=shard_bytes,
        block_rows=block_rows,
    )
    node_to_idx = {
        to_signed_int64(value): idx for idx, value in enumerate(fingerprints)
    }
    actual = label_connected_components(
        len(fingerprints),
        [(node_to_idx[a], node_to_idx[b]) for a, b in edges.collect()],
    )
    assert actual == cluster_fingerprints_brute_force(fingerprints, max_distance)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_documents):
    docs = sorted(sample_documents, key=lambda doc: doc["doc_id"])
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    groups = cluster_fingerprints_brute_force(fingerprints)
    expected = [
        (doc["doc_id"], f"{bits:016x}", docs[group]["doc_id"])
        for doc, bits, group in zip(docs, fingerprints, groups)
    ]
    assert len(set(groups)) < len(set(fingerprints)) < len(docs)
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )


def test_handles_edge_case_rows_and_large_duplicate_group(spark, like_a_cluster):
    rng = random.Random(7)
    words = random_words(rng, 300)
    near_duplicates = [
        " ".join([*words[:idx], "changed", *words[idx + 1 :]])
        for idx in range(0, 300, 10)
    ]
    long_text = " ".join(random_words(rng, 70_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one\vtwo",
        "É",
        "é",
        "two shingles tie in bits",
        long_text,
        *near_duplicates,
    ]
    rows = [
        *enumerate([*texts, *["the same text"] * 40]),
        (200, "twice"),
        (200, "twice"),
        (200, "other"),
        (None, "é"),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = cluster_fingerprints_brute_force(fingerprints)
    docs = table(
        spark,
        [(*row, 1, 2) for row in rows],
        "doc_id long, text string, node int, fingerprint int",
    )
    expected = [
        (row[0], to_signed_int64(value), rows[group][0])
        for row, value, group in zip(rows, fingerprints, groups)
    ]
    assert_same_rows(simhash_groups(docs).collect(), expected)


def test_keeps_exactly_one_row_per_group(spark):
    retained = [
        (1, "a b", "x"),
        (3, None, None),
        (5, "twice", "x"),
        (5, "same id", "x"),
        (None, "no id", "x"),
    ]
    duplicates = [
        (2, "A  B", "x"),
        (None, "a b", "x"),
        (4, " ", "x"),
        (5, "twice", "x"),
        (5, "twice", "y"),
        retained[-1],
    ]
    docs = table(
        spark,
        [(*row, 0) for row in duplicates + retained],
        "doc_id long, text string, row string, `a.b` int",
    )
    assert_same_rows(
        drop_near_duplicates(docs).collect(), [(*row, 0) for row in retained]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(table(spark, [])).collect() == []
