import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from lapledger.scratch import scratch_scope
from lapledger.session import build_session
from lapledger.sources.lake import Lake
from tests.builders import write_dataset
from tests.comparing import get_physical_plan
from tests.tangled import generate_fuzz_tables


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # JIT compilation and checksum files dominate the runtime of thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.buffer.pageSize": "1m",
    }
    spark_session = build_session("local[4,2]", settings)
    spark_session.sparkContext.setLogLevel("ERROR")
    if not spark_session.sparkContext.getCheckpointDir():
        spark_session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("shared"))
        )
    return spark_session


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    with scratch_scope():
        yield session


@pytest.fixture
def configure(session) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, session.conf.get(name))
            session.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        session.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Force the query plans used for large data, and set a session time zone far from UTC."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )


@pytest.fixture
def scalable_plans(monkeypatch) -> None:
    """Fail on ``write`` or ``toArrow`` if the plan has a Cartesian product, nested loop join or Python UDF."""
    unscalable_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
    )

    def with_plan_check(method: Callable) -> Callable:
        def wrapper(df):
            assert not unscalable_operators.search(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("tangled"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return a lake whose four tables have not been created yet."""
    return Lake.under(spark, str(tmp_path / "lake"))
