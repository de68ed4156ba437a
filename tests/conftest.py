"""Shared pytest fixtures."""

import pytest

from flowtally.plans.settings import settings
from flowtally.sources.topics import FolderBroker
from flowtally.streaming.sinks import Outputs
from tests.support import (
    AppendableBrokerLog,
    create_local_session,
    write_edge_case_tables,
)


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategy used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "broker"))


@pytest.fixture
def log(spark, tmp_path):
    return AppendableBrokerLog(spark, tmp_path / "log")
