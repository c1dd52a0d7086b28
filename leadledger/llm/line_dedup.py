"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is a run of up to `min_lines` lines that is long enough to count as a duplicate. There are four steps:

1. Select the line with the minimum hash in each window as a fingerprint. This depends only on the window, so two
   occurrences of a long enough run are guaranteed to share a fingerprint in each of its windows.
2. Join positions on fingerprint and drop those whose fingerprint is unique.
3. Extend each match backwards and forwards to every window containing it. Matching windows are grouped rather than
   compared pairwise, so even a line shared by a third of the corpus costs no more per document than any other.
4. Delete all but the earliest occurrence in each group. Overlapping windows together cover longer runs.

Only DataFrame functions are used, and only hashes are shuffled until the last step.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_repeat,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from leadledger.llm.columns import DOC_KEY_COLUMNS, pack_documents
from leadledger.operators.skew import find_hot_keys, salted_join
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

# Avoid broadcast joins: every joined table grows with the corpus, and each deletions row grows with its document.
_SHUFFLE_HASH_HINT = "shuffle_hash"


def _hashed_lines(text: Column) -> Column:
    """Return the `number`, `hash` and `chars` of each non-blank line after trimming whitespace."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
        )

    trimmed = transform(split(text, "\n"), lambda line: trim(line, lit(" \t\r")))
    return F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )


def _winnow_fingerprints(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return one row per position selected by winnowing, with its `fingerprint` and the `windows` containing it."""
    radius = min_lines - 1
    padding = array_repeat(lit(None), radius)
    padded = docs.select(
        *DOC_KEY_COLUMNS,
        concat(padding, _hashed_lines(col("text")), padding).alias("lines"),
    )
    contexts = transform("lines", lambda _, i: F.slice("lines", i + 1, 2 * radius + 1))
    positions = padded.select(*DOC_KEY_COLUMNS, explode(contexts).alias("around"))

    context = [get("around", i) for i in range(2 * radius + 1)]
    line_hash = context[radius]["hash"]
    windows = []
    conditions = []
    for run in (
        context[first : last + 1]
        for first in range(min_lines)
        for last in range(radius, first + min_lines)
    ):
        hashes = array(*(line["hash"] for line in run))
        # The sum is null if the run extends past either end of the text.
        is_window = reduce(add, (line["chars"] for line in run)) >= (
            0 if len(run) == min_lines else min_chars
        )
        bounds = run[0]["number"].alias("first"), run[-1]["number"].alias("last")
        windows.append(
            when(is_window, struct(xxhash64(hashes).alias("content"), *bounds))
        )
        conditions.append(is_window & (line_hash == array_min(hashes)))

    output_columns = line_hash.alias("fingerprint"), array_compact(
        array(*windows)
    ).alias("windows")
    return positions.filter(reduce(or_, conditions)).select(
        *DOC_KEY_COLUMNS, *output_columns
    )


def _candidate_windows(fingerprints: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the windows around each position whose fingerprint occurs more than once."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )
    duplicate_keys = store_table(
        duplicate_keys, scratch_dir, "shared_fingerprints"
    ).hint(_SHUFFLE_HASH_HINT)
    matches = salted_join(
        fingerprints,
        duplicate_keys,
        "fingerprint",
        "left_semi",
        spread_by=["doc_hash", "windows"],
    )
    return store_table(
        matches.select(*DOC_KEY_COLUMNS, inline("windows")),
        scratch_dir,
        "extended_matches",
    )


def _find_repeated_lines(windows: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each document's `repeated` line numbers: those in a window that duplicates an earlier one."""
    position = struct("doc_order", "doc_hash", "first")
    groups = windows.groupBy("content").agg(
        F.min(position).alias("earliest"), F.max(position).alias("latest")
    )
    originals = store_table(
        groups.filter(col("earliest") < col("latest")).drop("latest"),
        scratch_dir,
        "originals",
    )
    occurrences = salted_join(
        windows,
        originals.hint(_SHUFFLE_HASH_HINT),
        "content",
        spread_by=["doc_hash", "first"],
    )
    line_numbers = explode(sequence("first", "last")).alias("number")
    duplicate_lines = occurrences.filter(position > col("earliest")).select(
        *DOC_KEY_COLUMNS, line_numbers
    )
    return duplicate_lines.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("number").alias("repeated")
    )


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 3,
    min_chars: int = 200,
) -> DataFrame:
    """Remove duplicate runs of lines from each row's text and add the removed line count as `lines_removed`.

    A run of consecutive lines is removed if it has at least `min_lines` lines or `min_chars` characters and an
    identical run starts earlier, either in a document with a smaller id or in the same document. A copied paragraph is
    therefore removed even if it is a single line, while a short recurring line and the first occurrence of any line are
    kept. Every qualifying run is detected. Lines are compared by 64-bit hash after trimming spaces, tabs and carriage
    returns. Blank lines are ignored when comparing, and are removed only from inside a deleted window.

    Null, empty or blank text is unchanged, and text with all its lines removed becomes empty. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document and get
    the same result. An existing `lines_removed` column is replaced, and all other columns pass through.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    packed_docs = pack_documents(docs, id_column, text_column, text=col(text_column))
    with scratch_folder(docs.sparkSession, "line_dedup") as scratch_dir:
        fingerprints = store_table(
            _winnow_fingerprints(packed_docs, min_lines, min_chars),
            scratch_dir,
            "fingerprints",
        )
        deletions = _find_repeated_lines(
            _candidate_windows(fingerprints, scratch_dir), scratch_dir
        )
        deletions = materialize(deletions, "repeated_lines").hint(_SHUFFLE_HASH_HINT)
        hot_keys = find_hot_keys(fingerprints, "doc_hash")

    text = col("row")[text_column]
    has_duplicates = col("repeated").isNotNull()
    joined_docs = salted_join(
        packed_docs,
        deletions,
        DOC_KEY_COLUMNS,
        "left",
        spread_by=[col("row").cast("string")],
        busy=hot_keys,
    )
    split_docs = joined_docs.select(
        "row", "repeated", when(has_duplicates, split(text, "\n")).alias("lines")
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "repeated")
    deduped_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    row = col("row").withField(
        f"`{text_column}`", when(has_duplicates, deduped_text).otherwise(text)
    )
    row = row.withField(
        "lines_removed", when(has_duplicates, size("repeated")).otherwise(0)
    )
    return split_docs.select(row.alias("row")).select("row.*")
