import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tributary.session import local_session

    session = local_session(shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def topic(spark):
    """Build a topic-shaped DataFrame from payload lines in arrival order."""
    import datetime as dt

    def make(lines, start_id=0):
        base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
        rows = [(start_id + i, 0, base + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
        return spark.createDataFrame(
            rows, "msg_id bigint, topic_partition int, arrival_ts timestamp, line string")

    return make


@pytest.fixture()
def scratch(spark):
    from tributary.session import work_dir

    return work_dir(spark, "test")
