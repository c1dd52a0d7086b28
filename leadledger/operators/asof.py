"""As-of join: point-in-time lookups into the history of each event's key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from leadledger.operators.joins import null_safe_join, union_by_name
from leadledger.operators.skew import NUM_SALTS, HotKeys, find_hot_keys
from leadledger.operators.timeline import RunningAggregate, Timeline, running_max
from leadledger.sources.workspace import materialize


def latest_row(time: str, tiebreaker: str, *fields: str) -> RunningAggregate:
    """Build a lookup for the latest history row at or before the event, as a struct of the named columns.

    Ties go to the highest `tiebreaker`. Rows with a null time never match, on either side. Null fields in the
    latest row are not forward-filled from older rows.
    """
    return running_max(struct(time, tiebreaker, *fields)).only(col(time).isNotNull())


def _asof_join_regular(
    events: DataFrame,
    history: DataFrame,
    timeline: Timeline,
    lookups: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Join non-skewed keys with one shuffle and one scan over the union of each key's events and history."""
    join_cols = [timeline.key, timeline.time]
    packed_events = events.select(
        *join_cols, struct(*events.drop(*join_cols).columns).alias("_event")
    )
    is_event = col("_event").isNotNull()
    history_lookups = {name: lookup.only(~is_event) for name, lookup in lookups.items()}
    scanned = timeline.scan(
        union_by_name([history, packed_events]).repartition(timeline.key),
        **history_lookups,
    )
    return scanned.filter(is_event).select(*join_cols, "_event.*", *lookups)


def _asof_join_skewed(
    events: DataFrame,
    history: DataFrame,
    timeline: Timeline,
    lookups: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Join hot keys using salting.

    Both sides are read once and materialized, with history pre-aggregated per key and timestamp. Each lookup result
    is replicated once per salt among its events, so even a burst at a single timestamp is spread across tasks.
    """
    join_cols = [timeline.key, timeline.time]
    aggregated_history = history.groupBy(*join_cols).agg(
        *(lookup.total().alias(name) for name, lookup in lookups.items())
    )
    salted = events.withColumn(
        "_salt", pmod(F.hash(monotonically_increasing_id()), lit(NUM_SALTS))
    )
    combined = materialize(union_by_name([aggregated_history, salted]), "busy_rows")

    is_event = col("_salt").isNotNull()
    event_rows = combined.filter(is_event).select(*salted.columns)
    event_salts = event_rows.groupBy(*join_cols).agg(
        collect_set("_salt").alias("_salts")
    )
    merge_lookups = {
        name: replace(lookup, value=col(name)) for name, lookup in lookups.items()
    }
    scanned = timeline.scan_by_day(
        union_by_name(
            [combined.filter(~is_event).select(*join_cols, *lookups), event_salts]
        ),
        **merge_lookups,
    )
    lookup_results = scanned.select(
        *join_cols, explode("_salts").alias("_salt"), *lookups
    )
    return null_safe_join(event_rows, lookup_results, [*join_cols, "_salt"])


def asof_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    busy: HotKeys | None = None,
    additive: Sequence[str] = (),
    **lookups: RunningAggregate,
) -> DataFrame:
    """Return each event once, with one added column per lookup into its key's history. Null keys never match.

    Both sides must have the `key` and `time` columns; the lookups refer to columns of `history`. Events and history
    are unioned and scanned in time order, which keeps the work linear and avoids joining each event to its entire
    history.

    Args:
        busy: The hot keys. Detected from both sides if omitted.
        additive: Columns of `events` that the caller will only sum. If given, hot-key events that match on all
            other columns are pre-aggregated into one row before the shuffle.
    """
    has_key = col(key).isNotNull()
    keyed_events = events.filter(has_key)
    history = history.filter(has_key)
    timeline = Timeline(key, time)
    if busy is None:
        busy = find_hot_keys(history.select(key).union(keyed_events.select(key)), key)

    parts = [events.filter(~has_key)]
    if busy:
        is_hot = busy.contain(key)
        hot_events = keyed_events.filter(is_hot)
        if additive:
            hot_events = hot_events.groupBy(*hot_events.drop(*additive).columns).agg(
                *(F.sum(name).alias(name) for name in additive)
            )
        parts.append(
            _asof_join_skewed(hot_events, history.filter(is_hot), timeline, lookups)
        )
        keyed_events = keyed_events.filter(~is_hot)
        history = history.filter(~is_hot)
    return union_by_name(
        [_asof_join_regular(keyed_events, history, timeline, lookups), *parts]
    ).select(*events.columns, *lookups)
