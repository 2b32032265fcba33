from __future__ import annotations

import os
import re
from pathlib import Path

import pytest

from cupel import Lake, build_session
from cupel.sources.files import FileSystemClient
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone and a low hot-key threshold.

    Neither setting should affect results. Failed tasks are retried, as on a cluster.
    """
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.cupel.hotKeyRows": "10",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def given_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), []),
    )


@pytest.fixture
def new_lake(spark, tmp_path_factory):
    """Return a factory that creates a lake with tables seeded from the given rows."""
    return lambda **tables: Lake(
        spark, write_tables(tmp_path_factory.mktemp("lake"), **tables)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that fails each table's first commit and retries the job until it succeeds."""
    original_create = FileSystemClient.create
    failed_tables = []

    def create_or_fail(fs_client, path, text=""):
        table_match = re.search(r"([^/]+)/[^/]+/_COMMITTED$", path)
        if table_match and table_match[1] not in failed_tables:
            failed_tables.append(table_match[1])
            raise OSError("made-up outage")
        original_create(fs_client, path, text)

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(FileSystemClient, "create", create_or_fail)
            while True:
                try:
                    job()
                    return failed_tables
                except Exception as error:
                    if "made-up outage" not in str(error):
                        raise

    return run_with_retries
