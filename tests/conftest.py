import os
import re
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_INPUT_CONF, get_physical_plan, write_tables
from tidepeg import Warehouse, build_session

# Matches joins without join keys, row-at-a-time Python UDFs, and unpartitioned windows, which run in a single task.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))"
)

# The tests run thousands of tiny jobs, so minimising tasks and sidecar files makes them much faster.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the queries run on",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="the seed of the generated awkward tables",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="plan every query as if its tables were large",
    )


@pytest.fixture(scope="session")
def spark(request):
    session = build_session(
        "local[4]",
        SPARK_CONF
        | (LARGE_INPUT_CONF if request.config.getoption("--as-if-large") else {}),
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_tables(request, spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_tables(request.config.getoption("--awkward-seed")),
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request) -> str:
    """Return the input directory, parametrised over the sample, generated edge-case and empty tables."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(autouse=True)
def only_scalable_plans(monkeypatch):
    """Fail any test that stages, writes or collects a DataFrame with an unscalable physical plan."""

    def with_plan_check(method):
        def wrapper(df, *args, **kwargs):
            plan = get_physical_plan(df)
            assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
            return method(df, *args, **kwargs)

        return wrapper

    for name in ("observe", "toArrow"):
        monkeypatch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
