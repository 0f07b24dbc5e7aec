from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from motorledger.operators.scratch import scratch_folder
from motorledger.session import build_session, run_concurrently
from motorledger.sinks.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Reduce per-job overhead, which otherwise dominates across thousands of tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_shared_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_inputs(spark, small_dir, awkward_dir, empty_dir):
    """Run a check on the realistic, edge-case and empty inputs, concurrently to save time."""

    def run_check(check, input_dir: str) -> None:
        try:
            check(input_dir)
        except Exception as error:
            raise AssertionError(
                f"failed on {input_dir}: {str(error)[:2000]}"
            ) from error

    input_dirs = (small_dir, awkward_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, [partial(run_check, check, d) for d in input_dirs]
    )


@pytest.fixture
def inputs_of(tmp_path_factory):
    """Return a function that writes an input folder from lists of partial rows."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "año 100% out")


@pytest.fixture
def store(spark, output_dir) -> Store:
    return Store(spark, output_dir)


@pytest.fixture
def configured(spark):
    """Override Spark session options for the duration of one test."""
    original_options = {}

    def configure(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_options.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def unaided(configured):
    """Disable automatic broadcast joins and adaptive execution, which would mask data skew."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configured({"spark.sql.adaptive.enabled": "false"})


@pytest.fixture
def new_scratch_tables(spark):
    """Return a function that lists the scratch tables created by the test that still exist."""
    root = Path(scratch_folder(spark, "any").removeprefix("file:")).parent
    existing_tables = set(root.glob("table-*"))
    return lambda: set(root.glob("table-*")) - existing_tables
