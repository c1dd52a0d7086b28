"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    size,
    xxhash64,
)

# Composite key that distinguishes documents even with null or duplicate IDs. The first column is numeric, for salting.
DOC_KEY_COLUMNS = ("doc_hash", "doc_order")


def clean_text(text_column: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_column), lit("")))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, infinite or NaN components. The result is never null."""
    all_finite = forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def nulls_last_key(id_column: str) -> Column:
    """Build a key that sorts by ID with nulls last and also works as a null-safe join key."""
    return F.struct(
        col(id_column).isNull().alias("missing"), col(id_column).alias("id")
    )


def pack_documents(
    docs: DataFrame, id_column: str, text_column: str, **derived_columns: Column
) -> DataFrame:
    """Pack each document into a `row` struct, alongside its `DOC_KEY_COLUMNS` and any derived columns.

    Nesting the caller's columns prevents name collisions with an operator's intermediate columns.
    """
    return docs.select(
        F.struct("*").alias("row"),
        xxhash64(id_column, text_column).alias("doc_hash"),
        nulls_last_key(id_column).alias("doc_order"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})
