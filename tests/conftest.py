import os
import sys
from contextlib import contextmanager

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = str(tmp_path_factory.mktemp("ckpt"))
    out = str(tmp_path_factory.mktemp("out"))
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.cohortlens.output.dir", out)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.cohortlens.output.dir", out)
    yield session
    session.stop()


@contextmanager
def _small_shuffles_merged(spark, merged):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, merged)
    yield
    spark.conf.set(name, before)


@pytest.fixture(params=["true", "false"], ids=["one_task", "many_tasks"])
def merged_tasks(spark, request):
    """Whether small shuffles end in one task, as on small tables, or in many, as on large ones."""
    with _small_shuffles_merged(spark, request.param):
        yield


@pytest.fixture
def many_tasks(spark):
    """Shuffles end in many tasks, as on large tables."""
    with _small_shuffles_merged(spark, "false"):
        yield


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set")
    return path
