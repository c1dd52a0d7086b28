"""The full refresh pipeline: export files -> raw tables -> staging tables -> mart -> spreadsheet.

Each layer is written to a folder of the same name and is built only from the previous layer's stored output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadledger.ingest.raw_layer import Exports
from leadledger.plans.dashboard import export_mart
from leadledger.plans.mart import MART_TABLE, mart_from_staging
from leadledger.plans.staging import build_staging_layer, read_staging_layer
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.files import read_marker, write_marker
from leadledger.sources.tables import Sources, read_table, store_table, store_tables
from leadledger.sources.workspace import scratch_folder

LAYERS = ("raw", "staging", "mart", "export")


class LayerError(ValueError):
    """Raised when a refresh starts at a layer whose upstream layer is incomplete or stale."""


def load_raw_layer(
    spark: SparkSession, exports: Exports, raw_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the raw tables and the quarantine table, and return them keyed by name."""
    with scratch_folder(spark, "lines") as scratch_dir:
        return store_tables(spark, exports.typed_tables(spark, scratch_dir), raw_dir)


@dataclass(frozen=True)
class RefreshPipeline:
    """Rebuilds all layers under `output_dir` from the exports. With `daily_fx`, SMS costs use daily exchange rates."""

    spark: SparkSession
    exports: Exports
    output_dir: str
    rules: Rules = DEFAULT_RULES
    daily_fx: bool = False

    def run(self, start_at: str = LAYERS[0], stop_after: str = LAYERS[-1]) -> None:
        """Build the layers from `start_at` through `stop_after`. The layer before `start_at` must be complete."""
        start_index = LAYERS.index(start_at)
        stop_index = LAYERS.index(stop_after)
        if start_index > len(self.complete_layers()):
            raise LayerError(
                f"cannot start at {start_at}: the {LAYERS[start_index - 1]} layer is incomplete or out of date"
            )
        builders = (
            self._build_raw,
            self._build_staging,
            self._build_mart,
            self._build_export,
        )
        for index in range(start_index, stop_index + 1):
            self._record(LAYERS[:index])
            builders[index]()
            self._record(LAYERS[: index + 1])

    def resume(self, stop_after: str = LAYERS[-1]) -> None:
        """Resume an interrupted run from the first incomplete layer."""
        pending_layers = LAYERS[len(self.complete_layers()) :]
        if pending_layers:
            self.run(pending_layers[0], stop_after)

    def complete_layers(self) -> tuple[str, ...]:
        """Return the layers that are fully written and up to date with their upstream layers."""
        return tuple(read_marker(self.spark, self.folder("_progress")).split())

    def folder(self, layer: str) -> str:
        return f"{self.output_dir.rstrip('/')}/{layer}"

    def stored_mart(self) -> DataFrame:
        return read_table(self.spark, self.folder("mart"), MART_TABLE)

    def _record(self, completed_layers: tuple[str, ...]) -> None:
        write_marker(self.spark, self.folder("_progress"), " ".join(completed_layers))

    def _build_raw(self) -> None:
        load_raw_layer(self.spark, self.exports, self.folder("raw"))

    def _build_staging(self) -> None:
        sources = Sources.read(self.spark, self.folder("raw"), daily_fx=self.daily_fx)
        build_staging_layer(sources, self.folder("staging"), self.rules)

    def _build_mart(self) -> None:
        staging = read_staging_layer(self.spark, self.folder("staging"))
        store_table(mart_from_staging(staging), self.folder("mart"), MART_TABLE)

    def _build_export(self) -> None:
        export_mart(self.stored_mart(), self.folder("export"))
