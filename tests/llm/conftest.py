import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a small DataFrame over several partitions."""

    def build(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return build
