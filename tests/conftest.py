import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparing import rows_of
from tests.shop import Shop
from tillflow.jobs import discover_jobs
from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Tests run a lot of code on few rows, so the JVM's fast C1 compiler is the better fit.
    java_options = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
    java_options.append(f"-Dderby.stream.error.file={scratch_dir}/derby.log")
    session = build_session(
        "tillflow tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.shuffle.partitions": 2,
            # The default manager spawns a process for each checkpoint file on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": False,
            # Results must be time zone independent, so use a zone with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def shop(spark, tmp_path) -> Shop:
    """Return a Shop with empty data and work directories for a test to populate."""
    return Shop(spark, tmp_path)


@pytest.fixture(scope="module")
def run_jobs(spark, request):
    """Yield a function that submits a job for each ``name`` in the module's selected tests.

    Jobs mostly wait on small data, so they run concurrently, each in its own session to isolate
    its views and configuration.
    """
    jobs_by_name = discover_jobs()
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name: str, data_dir: str) -> list[dict]:
        return rows_of(jobs_by_name[name](spark.newSession(), data_dir))

    def submit_jobs(data_dir: str) -> dict[str, Future]:
        return {name: pool.submit(run_job, name, data_dir) for name in job_names}

    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    yield submit_jobs
    pool.shutdown(cancel_futures=True)
