import os

import pytest


@pytest.fixture
def stored(spark, tmp_path):
    """Store rows as a table of a data folder; returns the folder."""
    def store(name: str, rows: list[tuple], schema: str) -> str:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(tmp_path, f"{name}.parquet"))
        return str(tmp_path)
    return store
