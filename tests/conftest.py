import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clickledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import get_executed_plan, write_tables

# JIT compilation dominates runtime on tiny inputs, so using only the C1 compiler is faster.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in generate_edge_case_tables()}
    )


@pytest.fixture
def destination(tmp_path):
    return str(tmp_path / "destination")


@pytest.fixture
def source_with(tmp_path_factory):
    """Return a factory that creates a source folder containing only the given tables."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def plans_written_to(monkeypatch):
    """Record the physical plan of each Parquet write and return a lookup by path substring."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args, **options):
        recorded_writes.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring: [
        plan for path, plan in recorded_writes if substring in path
    ]
