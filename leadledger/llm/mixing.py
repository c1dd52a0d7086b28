"""Weighted source mixing with hierarchical token budgets.

Documents are grouped into a tree, for example by domain, language and source. Each node's token budget is split among
its children by weight. A branch is capped at a maximum number of epochs (passes over its documents). Any shortfall is
redistributed to its siblings by weight, and moves to the parent's siblings only once they are all exhausted.

Each leaf fills its budget with full epochs, then with a prefix of the next epoch in seeded order. Only DataFrame
functions are used. Texts are never sorted: each prefix's cutoff is computed from token counts and applied as a filter.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    sqrt,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from leadledger.llm.columns import pack_documents
from leadledger.operators.skew import lookup_join
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree. Weights are relative to the siblings present in the data; 0 excludes a branch.

    Attributes:
        by: The column or expression giving a document's branch name. Null is a valid name.
        weights: Weights keyed by branch name or by path (a tuple of names from the root). Paths take precedence.
        default_weight: The weight of branches not listed in `weights`.
    """

    by: str | Column
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (col(self.by) if isinstance(self.by, str) else self.by).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the branch identified by `path`."""
        by_path = {
            key: weight
            for key, weight in self.weights.items()
            if isinstance(key, tuple)
        }
        by_name = {
            (key,): weight
            for key, weight in self.weights.items()
            if not isinstance(key, tuple)
        }
        lookups = [
            _lookup_weight(table, key)
            for table, key in ((by_path, path), (by_name, F.slice(path, -1, 1)))
            if table
        ]
        return coalesce(*lookups, lit(float(self.default_weight)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Configuration for a data mixture.

    Attributes:
        levels: The levels of the tree, from root to leaf.
        total_tokens: The token budget. Defaults to the total token count of the input.
        max_epochs: The maximum number of passes over a leaf's tokens. May be fractional.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or not 0 < self.max_epochs < math.inf
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, a positive number of epochs and a budget that is not negative"
            )


def _lookup_weight(weights: Mapping[tuple, float], lookup_key: Column) -> Column:
    keys = array(
        *(array(*(lit(name).cast("string") for name in key)) for key in weights)
    )
    return try_element_at(
        map_from_arrays(keys, lit([float(weight) for weight in weights.values()])),
        lookup_key,
    )


def count_words(text_column: str) -> Column:
    """Count whitespace-separated words to approximate the token count without a tokenizer."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)).cast("long")


def _allocate_budget(branches: DataFrame) -> DataFrame:
    """Split each `parent_budget` among its branches by `weight`, capping each branch at its `supply`.

    Uses water-filling: all unsaturated branches get the same tokens per unit of weight. Branches are sorted in
    saturation order. Each one's candidate rate is the budget left after all preceding branches saturate, divided by
    the remaining weight. The maximum candidate rate is used.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("supply") / col("weight"), "branch")

    def sum_preceding(column: str) -> Column:
        return coalesce(
            F.sum(column).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    remaining_weight = greatest(
        F.sum("weight").over(sibling_window) - sum_preceding("weight"), col("weight")
    )
    rates = branches.withColumn(
        "rate", (col("parent_budget") - sum_preceding("supply")) / remaining_weight
    )
    shares = rates.withColumn(
        "share", least("supply", col("weight") * F.max("rate").over(sibling_window))
    )
    # Round the running total rather than each share, so the budgets sum to the parent budget.
    rounded_share = F.round(sum_preceding("share") + col("share")) - F.round(
        sum_preceding("share")
    )
    return shares.select(
        "branch", least("supply", rounded_share.cast("long")).alias("budget")
    )


def _with_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add a `budget` column to a materialized table of leaves with `path` and `tokens` columns."""
    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    weights = [
        level.weight(F.slice("path", 1, depth))
        for depth, level in enumerate(recipe.levels, start=1)
    ]
    included_leaves = leaves.filter(array_min(array(*weights)) > 0)
    supply = F.sum(floor(col("tokens") * recipe.max_epochs)).alias("supply")

    budgets = None
    for depth, level in enumerate(recipe.levels, start=1):
        branches = included_leaves.groupBy(
            F.slice("path", 1, depth).alias("branch")
        ).agg(supply)
        branches = branches.withColumns(
            {
                "parent": F.slice("branch", 1, depth - 1),
                "weight": level.weight("branch"),
            }
        )
        if budgets is None:
            budgets = _allocate_budget(
                branches.withColumn("parent_budget", lit(total_tokens))
            )
        else:
            budgets = _allocate_budget(
                branches.join(budgets.toDF("parent", "parent_budget"), "parent")
            )
    return leaves.join(
        budgets.withColumnRenamed("branch", "path"), "path", "left"
    ).fillna(0, ["budget"])


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's final, partial epoch."""
    return xxhash64(lit(seed), "full_epochs", "doc_hash")


def _find_token_cutoff(token_counts: DataFrame, order_column: str) -> DataFrame:
    """Find each leaf's group where cumulative `tokens` reach `wanted`, and the tokens still `wanted` at its start."""
    totals = token_counts.groupBy("leaf", "wanted", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - col("tokens")
    totals = totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return totals.filter(col("wanted").between(1, col("tokens"))).select(
        "leaf", order_column, "wanted"
    )


def _sampling_thresholds(
    doc_sizes: DataFrame, plan: DataFrame, seed: int, scratch_dir: str
) -> DataFrame:
    """Return `last_draw`, the largest sampling key to include, for each leaf with a partial epoch.

    A leaf of n documents is bucketed into sqrt(n) key ranges. Token totals identify the range containing the cutoff,
    and only that range is sorted, so no task processes more than about sqrt(n) rows of a leaf.
    """
    candidates = lookup_join(
        doc_sizes, plan.filter(col("wanted") > 0), "leaf", spread_by=["doc_hash"]
    )
    candidates = candidates.withColumn("draw", _sampling_key(seed))
    candidates = candidates.withColumn(
        "range", floor(col("draw") / 2.0**64 * sqrt("documents"))
    )
    cutoff_ranges = store_table(
        _find_token_cutoff(candidates, "range"), scratch_dir, "last_ranges"
    )
    cutoff_docs = lookup_join(
        candidates.drop("wanted"),
        cutoff_ranges,
        ["leaf", "range"],
        spread_by=["draw"],
        keys_like=doc_sizes,
    )
    return _find_token_cutoff(cutoff_docs, "draw").select(
        "leaf", col("draw").alias("last_draw")
    )


def _assign_leaves(
    docs: DataFrame,
    recipe: MixtureRecipe,
    id_column: str,
    text_column: str,
    tokens_column: str | None,
) -> DataFrame:
    """Pack the documents with a positive token count, adding their `path`, its `leaf` join key and `tokens`."""
    path = array(*(level.name() for level in recipe.levels))
    tokens = (
        col(tokens_column).cast("long") if tokens_column else count_words(text_column)
    )
    has_tokens = tokens > 0 if tokens_column else col(text_column).rlike(r"\S")
    return pack_documents(
        docs.filter(has_tokens),
        id_column,
        text_column,
        path=path,
        leaf=to_json(path),
        tokens=tokens,
    )


def _aggregate_leaves(doc_sizes: DataFrame) -> DataFrame:
    return doc_sizes.groupBy("leaf", "path").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )


def mixture_budgets(
    docs: DataFrame,
    recipe: MixtureRecipe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """Return the allocation `mix_sources` would target: each leaf's `path`, `documents`, `tokens` and `budget`."""
    leaves = materialize(
        _aggregate_leaves(
            _assign_leaves(docs, recipe, id_column, text_column, tokens_column)
        ),
        "leaves",
    )
    return _with_leaf_budgets(leaves, recipe).drop("leaf")


def mix_sources(
    docs: DataFrame,
    recipe: MixtureRecipe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """Sample a mixture, returning each selected row once per zero-based `epoch` in which it is used.

    Documents are never split, so each leaf meets its budget and overshoots by less than its last document. If the tree
    cannot fill the budget, every leaf contributes up to its cap. Sampling depends on the seed, ids and texts, not on
    partitioning.

    Rows with a null or non-positive token count, such as null or blank text, are never selected. Rows with the same id
    and text all count towards the budget and are selected together. Null ids are valid, and empty input produces an
    empty mixture. An existing `epoch` column is replaced, and all other columns pass through.

    Args:
        tokens_column: The column of per-document token counts, e.g. from `count_tokens`. Defaults to counting words.
    """
    packed_docs = _assign_leaves(docs, recipe, id_column, text_column, tokens_column)
    with scratch_folder(docs.sparkSession, "mixing") as scratch_dir:
        doc_sizes = store_table(
            packed_docs.select("leaf", "path", "doc_hash", "tokens"),
            scratch_dir,
            "sizes",
        )
        plan = _with_leaf_budgets(
            store_table(_aggregate_leaves(doc_sizes), scratch_dir, "leaves"), recipe
        ).select(
            "leaf",
            "documents",
            expr("budget div tokens AS full_epochs"),
            expr("budget % tokens AS wanted"),
        )
        plan = store_table(plan, scratch_dir, "plan")
        thresholds = _sampling_thresholds(
            doc_sizes.drop("path"), plan, recipe.seed, scratch_dir
        )
        plan = materialize(
            plan.select("leaf", "full_epochs").join(thresholds, "leaf", "left"),
            "mixture_plan",
        )
        docs_with_plan = lookup_join(
            packed_docs, plan, "leaf", spread_by=["doc_hash"], keys_like=doc_sizes
        )

    num_epochs = col("full_epochs") + when(
        _sampling_key(recipe.seed) <= col("last_draw"), 1
    ).otherwise(0)
    epochs = when(num_epochs > 0, sequence(lit(0), num_epochs.cast("int") - 1))
    exploded_docs = docs_with_plan.select("row", explode(epochs).alias("epoch"))
    return exploded_docs.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")
