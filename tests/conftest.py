import os
from itertools import count

import pytest
from pyspark.sql import SparkSession

from ebbwatch.operators import drift_replay, encoding, grouped_training, joins
from ebbwatch.plans.workspace import Workspace
from ebbwatch.runtime import SESSION_SETTINGS
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session that exposes code relying on the session time zone or on a single partition: the time zone
    has a DST transition within the test data, and shuffle partition coalescing is disabled.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 3)
    monkeypatch.setattr(grouped_training, "MAX_TASK_BYTES", 20_000)
    monkeypatch.setattr(drift_replay, "DAYS_PER_PASS", 4)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that patches a method to raise ``SimulatedCrash`` right after its n-th call completes."""

    def inject_crash(target, name, call=1):
        original = getattr(target, name)
        call_counter = count(1)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            if next(call_counter) == call:
                raise SimulatedCrash("stopped on purpose")
            return result

        monkeypatch.setattr(target, name, wrapper)

    return inject_crash


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/workspace")
