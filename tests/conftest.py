import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from creditloom.session import get_session
from tests import lender


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
    )
    with builder.getOrCreate():
        yield get_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def roughened_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the sample tables with added nulls, edge-case strings, duplicates and key skew."""
    return lender.write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("roughened"))


@pytest.fixture(scope="session")
def lender_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of a synthetic lending dataset with few columns and known predictors of default."""
    return lender.generate_dataset(tmp_path_factory.mktemp("lender"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def jobs_so_far(spark: SparkSession) -> Iterator:
    """Yield a function that counts the Spark jobs started by the test."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable partition coalescing and auto-broadcast joins to mimic execution on large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
