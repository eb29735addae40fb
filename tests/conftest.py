"""Shared test fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_edge_case_tables, write_tables
from tracklace.session import create_local_session
from tracklace.sources.store import Workspace


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with 1,000 corpus playlists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def stages(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed or written during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    return captured_dfs
