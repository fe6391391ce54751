"""Shared fixtures for the Spark session and the test datasets."""

import os

import pytest

from stowage.session import build_session
from tests.support import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "stowage-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # DST starts in this time zone on the last day of the logs, which must not affect results.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("awkward"), **datasets.awkward())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: datasets.create_df(spark, schema, rows)
