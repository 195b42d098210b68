"""Simulate large inputs by spreading a few documents across partitions and Arrow batches."""

import pytest

from tests.settings import LARGE_DATA_SETTINGS


@pytest.fixture
def as_if_large(configure):
    configure(
        {**LARGE_DATA_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
