"""Shared Spark session and archive fixtures."""

import itertools
import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_archive
from verdictflow.runtime import sizing
from verdictflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC, with a DST change in the test data: results must not depend on the zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session that forces large-table plans: no broadcasts, and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(sizing.SINGLE_TASK_BYTES, -1)
    session.conf.set(sizing.SLICE_ROWS, 20)
    return session


@pytest.fixture(params=["spark", "split_spark"])
def any_spark(request):
    """Run a test once with small-table plans and once with large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_archive():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_archive():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def archive(tmp_path):
    """Return a factory that writes an archive from lists of rows. Omitted tables are empty."""
    counter = itertools.count()
    return lambda **tables: write_archive(
        tmp_path / f"archive-{next(counter)}", **tables
    )


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "out")
