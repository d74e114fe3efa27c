import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ticklake.session import use_utc


@pytest.fixture(scope="session")
def spark():
    # A private checkpoint folder for this test session (the setting a cluster would provide).
    scratch = tempfile.mkdtemp(prefix="ticklake-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    use_utc(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir(spark):
    from ticklake.session import new_run_dir

    return new_run_dir(spark, "test")
