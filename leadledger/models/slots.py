"""Compact hashed feature vectors to the slots used in the training data.

Feature hashing needs far more slots than values to keep collisions rare, but on every training iteration Spark sends
a dense gradient, one number per slot, from the tasks to the driver. An unused slot's coefficient stays zero, so
dropping it does not affect predictions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, unwrap_udt


class UsedSlotsModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Selects `slots` from sparse vectors. Unlike `VectorSlicer`, it only processes each row's stored entries."""

    slots = Param(Params._dummy(), "slots", "the slots to keep, in ascending order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slots = np.array(self.getOrDefault(self.slots), np.int32)

        @arrow_udf(VectorUDT())
        def slice_vectors(vectors: pa.Array) -> pa.Array:
            indices = vectors.field("indices")
            values = vectors.field("values")
            hashed_indices = indices.flatten().to_numpy()
            offsets = indices.offsets.to_numpy()
            new_indices = np.searchsorted(slots, hashed_indices).astype(np.int32)
            is_selected = np.append(slots, -1)[new_indices] == hashed_indices
            new_offsets = np.append(0, is_selected.cumsum())[
                offsets - offsets[0]
            ].astype(np.int32)
            fields = {
                "type": vectors.field("type"),
                "size": np.full(len(vectors), len(slots), np.int32),
                "indices": pa.ListArray.from_arrays(
                    new_offsets, new_indices[is_selected]
                ),
                "values": pa.ListArray.from_arrays(
                    new_offsets, values.flatten().filter(is_selected)
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return dataset.withColumn(
            self.getFeaturesCol(), slice_vectors(unwrap_udt(self.getFeaturesCol()))
        )


class UsedSlots(Estimator, HasFeaturesCol):
    """Finds the slots in which any of the sparse vectors has an entry."""

    def _fit(self, dataset: DataFrame) -> UsedSlotsModel:
        used_slots = dataset.select(
            explode(unwrap_udt(self.getFeaturesCol())["indices"]).alias("slot")
        ).distinct()
        model = UsedSlotsModel()
        model.set(model.slots, sorted(used_slots.toArrow()["slot"].to_pylist()))
        model.set(model.featuresCol, self.getFeaturesCol())
        return model
