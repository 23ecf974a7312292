import pytest
from pyspark.sql import SparkSession

from herdline.sources import trade_reports
from tests.awkward_tables import write_edge_case_tables
from tests.support import local_session, sample_dir, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def little_python_memory(spark, monkeypatch):
    """Unset the session's Arrow batch size limit and fail any task that receives a report batch over 2 MB."""
    original_write_files = trade_reports._write_files

    def check_batch_size(batch):
        if batch.nbytes > 2 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def write_files_with_size_check(folder, watched, batches):
        return original_write_files(folder, watched, map(check_batch_size, batches))

    monkeypatch.setattr(trade_reports, "_write_files", write_files_with_size_check)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of tiny edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(request, awkward_dir) -> str:
    """Return the data directory chosen by indirect parametrization: a sample (default ``sf0.01``) or ``awkward``."""
    name = getattr(request, "param", "sf0.01")
    return awkward_dir if name == "awkward" else sample_dir(name)
