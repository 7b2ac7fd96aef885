import pytest

from wattloom.session import temporary_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions_and_small_batches(spark):
    """Use small Arrow batches so that even tiny tables cross batch boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with temporary_settings(spark, settings):
        yield
