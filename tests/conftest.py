import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from gridpulse.session import build_session
from gridpulse.sources import versioned
from gridpulse.sources.tables import SCHEMAS, read_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Queries on tiny tables finish too quickly to benefit from JIT optimization or distributed file listing.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a DST gap from 00:00 to 01:00 on 2013-10-20, which exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from tuples, given an input table name or a schema."""
    return lambda schema, rows: spark.createDataFrame(
        made_up.make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    """Read an edge-case table by name."""
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    """Force the large-data code paths by disabling broadcast joins and lowering the skew thresholds."""
    monkeypatch.setattr("gridpulse.operators.joins.BROADCAST_ROWS", -1)
    monkeypatch.setattr("gridpulse.operators.joins.READINGS_PER_LANE", 50)
    monkeypatch.setattr("gridpulse.operators.evaluation.RUNS_PER_LANE", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stopped_before_commit(monkeypatch):
    """Inject a failure between the write and the commit to the named table, and expect the job to raise it."""
    original_publish = versioned.publish_line

    @contextmanager
    def fail_before_commit(table_name):
        def publish_or_fail(spark, path, line):
            if f"/{table_name}/commits/" in path:
                raise RuntimeError("made-up stop")
            original_publish(spark, path, line)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(versioned, "publish_line", publish_or_fail)
            yield

    return fail_before_commit
