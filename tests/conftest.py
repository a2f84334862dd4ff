import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import DATA_DIR


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder
               .master("local[4]")
               .appName("covisit-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="covisit-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR
