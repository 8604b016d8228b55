"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from shelfline import Warehouse, build_session
from shelfline.sources.table import Layout, Table
from tests import awkward
from tests.rows import add_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    """Return the path to the smallest sample dataset."""
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir(data_dir) -> str:
    """Return the path to a sample dataset large enough to evaluate models and estimates."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, ties, duplicates and malformed text, and return their directory."""
    return add_rows(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def stopped_before():
    """Provide a context manager that injects and expects a failure just before a given table is published."""

    @contextmanager
    def fail_before_publish(table_name: str):
        original_publish = Table.publish

        def publish_or_fail(table, *args, **kwargs):
            if table.name.endswith(table_name):
                raise OSError("stopped")
            return original_publish(table, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped"
        ):
            patch.setattr(Table, "publish", publish_or_fail)
            yield

    return fail_before_publish


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the DataFrames written to tables and exports during a test, keyed by output path."""
    captured_writes, original_write = {}, Layout.write

    def capture_and_write(layout, rows, path, *args, **kwargs):
        captured_writes[path] = rows
        original_write(layout, rows, path, *args, **kwargs)

    monkeypatch.setattr(Layout, "write", capture_and_write)
    return captured_writes
