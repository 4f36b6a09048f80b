import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(
    [ROOT] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark():
    from keyledger.session import local_session
    session = local_session(cores=4, shuffle_partitions=4, app_name="keyledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(params=["whole", "cut"])
def scan_mode(request, spark):
    """Run a test with keys whole, and with every key above five rows cut into chunks."""
    if request.param == "cut":
        spark.conf.set("keyledger.scan.rowsPerChunk", "5")
    yield request.param
    spark.conf.unset("keyledger.scan.rowsPerChunk")
