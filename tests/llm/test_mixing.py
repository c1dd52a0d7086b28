import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from leadledger.llm import queries
from leadledger.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    mix_sources,
    mixture_budgets,
)
from tests.llm.corpus import table, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, tokens long"
)
LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"de": 5, ("web", "de"): 1}),
    MixtureLevel("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "small"): 50,
    ("web", "en", "large"): 1_000,
    ("web", "de", "only"): 400,
    ("books", "en", None): 5_000,
    ("books", "de", None): 5_000,
    ("spam", "en", "any"): 9_000,
}


@pytest.mark.parametrize(
    ("total", "max_epochs", "wanted"),
    [
        pytest.param(240, 1, [45, 45, 90, 10, 50, 0], id="no shortage"),
        pytest.param(
            960, 1, [50, 310, 360, 40, 200, 0], id="a sibling source makes up"
        ),
        pytest.param(
            1_440, 1, [50, 630, 400, 60, 300, 0], id="a sibling language makes up"
        ),
        pytest.param(
            2_650, 1, [50, 1_000, 400, 200, 1_000, 0], id="another domain makes up"
        ),
        pytest.param(
            99_999, 1.5, [75, 1_500, 600, 7_500, 7_500, 0], id="all are short"
        ),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, wanted
):
    docs = table(
        spark,
        [(0, "x", *path, tokens) for path, tokens in AVAILABLE_TOKENS.items()],
        DOCUMENTS_SCHEMA,
    )
    budgets = mixture_budgets(
        docs, MixtureRecipe(LEVELS, total, max_epochs), tokens_column="tokens"
    )
    assert {tuple(row.path): row.budget for row in budgets.collect()} == dict(
        zip(AVAILABLE_TOKENS, wanted)
    )


def test_fills_leaf_budgets_in_epoch_and_seeded_hash_order(spark, like_a_cluster):
    rng = random.Random(8)
    paths = rng.choices(list(AVAILABLE_TOKENS), [1, 30, 4, 6, 2, 2], k=600)
    docs = table(
        spark,
        [(doc_id, "x", *path, rng.randint(1, 60)) for doc_id, path in enumerate(paths)],
        DOCUMENTS_SCHEMA,
    )
    recipe = MixtureRecipe(LEVELS, total_tokens=12_345, max_epochs=2.5, seed=3)
    budgets = {
        tuple(row.path): row.budget
        for row in mixture_budgets(docs, recipe, tokens_column="tokens").collect()
    }
    assert sum(budgets.values()) == 12_345

    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<long>")))
    expected = []
    for doc in doc_epochs.orderBy(
        "epoch", xxhash64(lit(3), "epoch", xxhash64("doc_id", "text"))
    ).collect():
        if budgets[paths[doc.doc_id]] > 0:
            expected.append((doc.doc_id, doc.epoch))
            budgets[paths[doc.doc_id]] -= doc.tokens
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_sorted_rows(
        mix_sources(docs, recipe, tokens_column="tokens"), "doc_id", "epoch"
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", "a"),
        (1, "twice over", None),
        (1, "twice over", None),
        (2, "long " * 200_000, "a"),
    ]
    zero_token_rows = [(3, None, "a"), (4, "", "b"), (5, " \n", None)]
    schema = "doc_id long, text string, leaf string, epoch string"
    docs = table(spark, [(*row, "old") for row in rows + zero_token_rows], schema)
    recipe = MixtureRecipe(
        [MixtureLevel("leaf", {None: 2})], total_tokens=10**9, max_epochs=2
    )
    assert_same_rows(
        mix_sources(docs, recipe).collect(),
        [(*row, epoch) for row in rows for epoch in (0, 1)],
    )
    assert collect_sorted_rows(
        mix_sources(docs, replace(recipe, total_tokens=1)), "doc_id"
    ) == [(1,), (1,)]
    assert (
        mix_sources(docs.limit(0), replace(recipe, total_tokens=None)).collect() == []
    )


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("source", {"a": -1})
    with pytest.raises(ValueError, match="recipe"):
        MixtureRecipe([MixtureLevel("source")], max_epochs=0)


def allocate_budgets_recursively(capacities, levels, budget, path=()):
    """Allocate the budget by weight, capping each branch at its capacity and redistributing the rest to siblings."""
    if not levels:
        return {path: budget}
    pending, shares = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            pending[leaf[len(path)]] += capacity
    weights = {
        name: levels[0].weights.get(name, levels[0].default_weight) for name in pending
    }
    for name in sorted(pending, key=lambda name: pending[name] / weights[name]):
        weighted_share = (
            (budget - sum(shares.values()))
            * weights[name]
            / sum(weights[other] for other in pending)
        )
        shares[name] = min(weighted_share, pending.pop(name))
    child_budgets = (
        allocate_budgets_recursively(capacities, levels[1:], share, (*path, name))
        for name, share in shares.items()
    )
    return {leaf: share for branch in child_budgets for leaf, share in branch.items()}


def test_sample_data_meets_every_leaf_budget(spark, large_dir):
    domains = {
        source: domain
        for domain, sources in queries.DOMAIN_SOURCES.items()
        for source in sources
    }
    capacities = Counter()
    sampled_tokens = defaultdict(list)
    for doc in read_table_rows(large_dir, "documents"):
        capacities[
            domains.get(doc["source"], "web"), doc["lang"], doc["source"]
        ] += 2 * len(doc["text"].encode().split())
    for row in queries.training_mixture(spark, large_dir).collect():
        sampled_tokens[row.domain, row.lang, row.source].append(row.n_tokens)

    budgets = allocate_budgets_recursively(
        capacities, queries.training_recipe().levels, capacities.total() / 2
    )
    assert any(budgets[leaf] == capacities[leaf] for leaf in budgets)
    # Each of the three levels adds less than one token of rounding error.
    assert all(
        budget - 3 < sum(sampled_tokens[leaf]) < budget + 3 + max(sampled_tokens[leaf])
        for leaf, budget in budgets.items()
    )
    domain_tokens = {
        domain: sum(
            sum(sampled_tokens[leaf]) for leaf in sampled_tokens if leaf[0] == domain
        )
        for domain in ("web", "books")
    }
    assert domain_tokens == pytest.approx(
        {"web": capacities.total() / 4, "books": capacities.total() / 8}, rel=0.02
    )
