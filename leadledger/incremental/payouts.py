"""SCD Type 2 history of each partner charge's status and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.types import BooleanType, IntegerType

from leadledger.functions.parsing import parse_timestamp
from leadledger.operators.runs import collapse_unchanged_runs
from leadledger.sources.batches import BatchLog, UpsertTable, require_no_partial_batch
from leadledger.sources.schemas import LONG, MONEY, TEXT, TIME, build_schema

_STATE = {
    "status": IntegerType(),
    "revenue": MONEY,
    "partner_id": TEXT,
    "country": TEXT,
}
_VERSIONS = build_schema(id=LONG, changed_at=TIME, seq=LONG, **_STATE)
_PERIODS = build_schema(
    id=LONG, valid_from=TIME, valid_to=TIME, **_STATE, withdrawn=BooleanType()
)
_PERIOD_KEYS = ["id", "valid_from"]


def charge_versions(payouts: DataFrame) -> DataFrame:
    """Convert payouts to versions that take effect at `updated_at` if it parses, else at `created_at`, else never."""
    changed_at = coalesce(parse_timestamp(col("updated_at")), "created_at")
    return payouts.withColumns(
        {"changed_at": changed_at, "partner_id": col("partner_full_id")}
    ).to(_VERSIONS)


def charge_periods(versions: DataFrame) -> DataFrame:
    """Collapse each charge's full version history into validity periods of unchanged status and amount."""
    return collapse_unchanged_runs(
        versions, "id", "changed_at", "seq", tracked=["status", "revenue"]
    )


def _diff_periods(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return new and changed periods, plus `withdrawn` tombstones for stored periods that no longer exist."""
    attributes = struct("valid_to", *_STATE)
    return (
        recomputed.select(*_PERIOD_KEYS, attributes.alias("new"))
        .join(
            stored.select(*_PERIOD_KEYS, attributes.alias("old")), _PERIOD_KEYS, "full"
        )
        .filter(~col("new").eqNullSafe(col("old")))
        .select(*_PERIOD_KEYS, "new.*", col("new").isNull().alias("withdrawn"))
    )


class PayoutHistory:
    """Validity periods of unchanged status and amount per charge.

    All versions are retained because a late-arriving one can split a period or merge two. Each batch recomputes the
    periods of its charges and upserts the differences. Both tables are clustered by id, so only
    the id ranges present in the batch are read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = BatchLog(
            spark, folder, "payout_versions", _VERSIONS, col("id")
        )
        self._periods = UpsertTable(
            spark, folder, "payout_periods", _PERIODS, _PERIOD_KEYS, col("id")
        )

    def merge(self, batch_number: int, batch: DataFrame) -> None:
        require_no_partial_batch(batch_number, [self._versions], self._periods)
        incoming = self._versions.append(batch_number, charge_versions(batch))
        recomputed = charge_periods(
            incoming.unionByName(
                self._versions.read(through=batch_number - 1, like=incoming)
            )
        )
        stored = self._periods.read(through=batch_number - 1, like=incoming)
        self._periods.upsert(
            batch_number, _diff_periods(stored.filter(~col("withdrawn")), recomputed)
        )

    def periods(self) -> DataFrame:
        """Return one row per charge and period. Periods are contiguous, and the last is open-ended and current."""
        valid_periods = self._periods.read().filter(~col("withdrawn"))
        return valid_periods.select(
            "id",
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            *_STATE,
        )
