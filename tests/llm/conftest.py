from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import read_table_rows
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return read_table_rows(sample_dir, "documents")


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small tables, with multiple shuffle partitions and small Arrow batches."""
    cluster_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, LARGE_SCALE_CONF | cluster_conf):
        yield
