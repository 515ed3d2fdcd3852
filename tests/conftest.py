import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from spanline.session import DEFAULT_CONF
from spanline.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("spanline-tests")
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8",
                       "spark.checkpoint.dir": tempfile.mkdtemp(prefix="spanline-ckpt-")}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required; there is no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def table_dir(spark, tmp_path):
    """Write small hand-built tables as Parquet; absent tables are written empty."""
    def write(**rows_by_table):
        for name, schema in SCHEMAS.items():
            rows = rows_by_table.get(name, [])
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(table_path(str(tmp_path), name))
        return str(tmp_path)
    return write
