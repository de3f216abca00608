"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tallyfit.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(base_dir) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing the sample tables."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Directory containing a 10x larger sample, for evaluating model quality."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory containing small tables of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory with no data rows, only the models and requests from the edge-case tables."""
    config_table_names = (
        "linear_models",
        "fit_requests",
        "label_models",
        "word_vectors",
    )
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in config_table_names
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Data directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")
