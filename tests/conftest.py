import os
from contextlib import chdir
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.session import build_session
from tests import awkward
from tests.support import PipelineEnvironment, SnapshotTables


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        help="a folder in TEST_DATA_DIR on which to run the whole-table tests",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests plan many small jobs, which finish faster with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must be in UTC regardless of the session time zone; a 45-minute offset exposes any dependence on it.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Mimic a cluster: failed tasks are retried once, and workers start in a directory where the package is not importable.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """The snapshot of the whole-table tests: by default the smallest given one, with the odd rows added."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    snapshot_name = request.config.getoption("--snapshot", None)
    if snapshot_name:
        return SnapshotTables(data_dir / snapshot_name)
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    for name, rows in awkward.make_rows_by_table().items():
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), snapshot_dir / f"{name}.parquet"
        )
    return SnapshotTables(snapshot_dir)


@pytest.fixture(scope="session")
def large_tables():
    """Return a snapshot large enough to check the models against their quality thresholds."""
    return SnapshotTables(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def run(spark, tables):
    """Return a function that runs a plan on the snapshot and caches the resulting Arrow table across tests."""
    return cache(lambda plan: plan(spark, str(tables.folder)).toArrow())


@pytest.fixture
def site(spark, tmp_path):
    return PipelineEnvironment(spark, tmp_path)
