"""Incremental attribution of repeat sales and messages, allowing events and touches to arrive out of order.

Each event is stored with its last known touch. Each customer's state holds its owner, latest touch and the days with
touches and events. Touches and events are clustered by day, so a batch reads only:

- stored events from the customer's earliest touch in the batch onward, or all of its events if the owner changes;
- for an event older than the customer's latest touch, the touches from that day and the last earlier day with touches.

On-time rows never read earlier days, regardless of the length of the customer's history. Most customers in a batch
have no affected events, so their touches and state are written without recomputing attribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from leadledger.concurrency import run_in_parallel
from leadledger.functions.times import to_day
from leadledger.operators.asof import asof_join
from leadledger.operators.joins import union_by_name
from leadledger.operators.selection import day_key_position, prefilter_by_bitmap
from leadledger.operators.skew import HotKeys, find_hot_keys, salted_join
from leadledger.plans.attribution import ADDITIVE_COLUMNS, last_touch, owner
from leadledger.sources.batches import BatchLog, UpsertTable
from leadledger.sources.schemas import (
    DAY,
    LONG,
    MONEY_SUM,
    TEXT,
    TIME,
    select_schema,
    build_schema,
)
from leadledger.sources.tables import store_table

_TOUCH = select_schema("touches", "created_at", "seq", "utm_source")
_OWNER = build_schema(seq=LONG, partner_id=TEXT, country=TEXT)
_STATE = {
    "owner": _OWNER,
    "last_touch": _TOUCH,
    "touch_days": ArrayType(DAY),
    "event_days": ArrayType(DAY),
}
_EVENT_KEYS = {"crm_id": TEXT, "created_at": TIME, "action": TEXT, "country": TEXT}


def _batch_customer_states(touches: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate each customer's state from the current batch only, as the struct `new`."""
    is_event = col("events").isNotNull()
    day = to_day("created_at")
    state = struct(
        owner().total().alias("owner"),
        last_touch().only(~is_event).total().alias("last_touch"),
        collect_set(when(~is_event, day)).alias("touch_days"),
        collect_set(when(is_event, day)).alias("event_days"),
        F.min(when(is_event, col("created_at"))).alias("first_event_at"),
    )
    return union_by_name([touches, events]).groupBy("crm_id").agg(state.alias("new"))


def _merged_state() -> dict[str, Column]:
    """Return expressions that merge the `old` and `new` state structs. `old` is null for a new customer."""
    merge_funcs = {
        "owner": least,
        "last_touch": greatest,
        "touch_days": array_union,
        "event_days": array_union,
    }
    return {
        name: coalesce(merge(f"old.{name}", f"new.{name}"), f"new.{name}")
        for name, merge in merge_funcs.items()
    }


def _affected_event_days() -> Column:
    """Return a customer's stored event days that may need reattribution or that receive new events."""
    owner_changed = ~col("owner").eqNullSafe(col("old.owner"))
    first_touch_day = array_min("new.touch_days")
    return F.filter(
        "old.event_days",
        lambda day: owner_changed
        | (day >= first_touch_day)
        | array_contains("new.event_days", day),
    )


def _candidate_touch_days() -> Column:
    """Return the stored touch days to search for late events' last touches. The latest touch is already in state."""
    stored_days = col("old.touch_days")
    preceding_days = transform(
        "new.event_days",
        lambda day: array_max(F.filter(stored_days, lambda touch_day: touch_day < day)),
    )
    has_late_event = col("new.first_event_at") < col("old.last_touch.created_at")
    return when(
        has_late_event,
        array_intersect(stored_days, concat("new.event_days", preceding_days)),
    )


def _explode_customer_days(customers: DataFrame, days: str) -> DataFrame:
    return customers.select("crm_id", explode(days).alias("created_at"))


def _with_owner(
    events: DataFrame, customers: DataFrame, owner_column: str, busy: HotKeys
) -> DataFrame:
    owners = customers.select("crm_id", col(owner_column).alias("owner"))
    return salted_join(events, owners, "crm_id", spread_by=["created_at"], busy=busy)


class AttributionLedger:
    """State tables under `folder`, used to compute the attribution changes caused by each batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        clustering_key = day_key_position("created_at", "crm_id")
        event_schema = build_schema(
            **_EVENT_KEYS, events=LONG, revenue=MONEY_SUM, last_touch=_TOUCH
        )
        self._customers = UpsertTable(
            spark, folder, "customers", build_schema(crm_id=TEXT, **_STATE), ["crm_id"]
        )
        self._touches = BatchLog(
            spark,
            folder,
            "touch_history",
            select_schema("touches", "crm_id", *_TOUCH.names),
            clustering_key,
        )
        self._events = UpsertTable(
            spark,
            folder,
            "customer_events",
            event_schema,
            list(_EVENT_KEYS),
            clustering_key,
        )

    def apply(
        self, number: int, touches: DataFrame, events: DataFrame, scratch: str
    ) -> DataFrame:
        """Apply a batch of touches and customer events. Both inputs are scanned several times.

        Returns:
            The affected events with `last_touch` and `owner`: the updated rows, plus retractions of the previous rows
            with `events` and `revenue` negated. Their postings sum to the attribution delta. The result reads from
            `scratch` and is identical if the batch is reapplied.
        """
        touches = touches.filter(col("crm_id").isNotNull()).select(
            "crm_id", *_TOUCH.names, "affid", "country"
        )
        events = events.dropna(subset=["crm_id", "created_at"])
        timestamped_touches = self._touches.append(
            number, touches.dropna(subset=["created_at"])
        )
        customers = self._updated_customers(
            number,
            touches,
            events,
            size=union_by_name([timestamped_touches, events]).count(),
        )
        customers = store_table(customers, scratch, "customers")
        steps = {
            "customers": lambda: self._customers.upsert(number, customers),
            "events": lambda: self._settle(
                number,
                timestamped_touches,
                events,
                customers.filter("has_events_at_stake"),
                scratch,
            ),
        }
        return run_in_parallel(self._spark, steps, lambda name: steps[name]())["events"]

    def _updated_customers(
        self, number: int, touches: DataFrame, events: DataFrame, size: int
    ) -> DataFrame:
        """Return updated customer state for a batch of `size` rows, plus the columns needed to attribute events."""
        # A key lookup takes several passes over the batch, which costs more than a full scan of a smaller table.
        lookup_keys = (
            union_by_name([touches, events])
            if self._customers.stored_rows(number - 1) > size
            else None
        )
        stored_state = self._customers.read(number - 1, lookup_keys).select(
            "crm_id", struct(*_STATE).alias("old")
        )
        customers = (
            _batch_customer_states(touches, events)
            .join(stored_state, "crm_id", "left")
            .withColumns(_merged_state())
        )
        return customers.withColumn("unsettled_days", _affected_event_days()).select(
            "crm_id",
            *_STATE,
            col("old.owner").alias("old_owner"),
            col("old.last_touch").alias("old_touch"),
            "unsettled_days",
            _candidate_touch_days().alias("deciding_days"),
            ((F.size("new.event_days") > 0) | (F.size("unsettled_days") > 0)).alias(
                "has_events_at_stake"
            ),
        )

    def _settle(
        self,
        number: int,
        touches: DataFrame,
        events: DataFrame,
        customers: DataFrame,
        scratch: str,
    ) -> DataFrame:
        """Upsert new and affected events with their last touch, and return the changes described in `apply`."""
        events_before = self._events.read(
            number - 1, like=_explode_customer_days(customers, "unsettled_days")
        )
        events_before = store_table(events_before, scratch, "events_before")
        candidate_touches = [
            prefilter_by_bitmap(touches, customers, "crm_id"),
            self._touches.read(
                number - 1, like=_explode_customer_days(customers, "deciding_days")
            ),
            customers.select("crm_id", "old_touch.*").dropna(subset=["created_at"]),
        ]
        sums = (F.sum(name).alias(name) for name in ADDITIVE_COLUMNS)
        merged = (
            union_by_name([events_before, events])
            .groupBy(*_EVENT_KEYS)
            .agg(*sums, F.max("last_touch").alias("last_touch"))
        )
        hot_keys = find_hot_keys(
            union_by_name([touches, events, events_before]), "crm_id"
        )
        matched = asof_join(
            merged,
            union_by_name(candidate_touches),
            "crm_id",
            "created_at",
            hot_keys,
            found=last_touch(),
        )

        events_after = matched.withColumn(
            "last_touch", greatest("last_touch", "found")
        ).to(self._events.schema)
        events_after = store_table(events_after, scratch, "events_after")
        self._events.upsert(number, events_after)
        retractions = events_before.withColumns(
            {name: -col(name) for name in ADDITIVE_COLUMNS}
        )
        return union_by_name(
            [
                _with_owner(events_after, customers, "owner", hot_keys),
                _with_owner(retractions, customers, "old_owner", hot_keys),
            ]
        )
