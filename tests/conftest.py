import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from costward.operators import joins, quantiles
from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A half-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dataset(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config option for the duration of the test."""
    modified_keys = []

    def set_conf(key: str, value: str) -> None:
        modified_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def stages_of(spark):
    """Return a function that runs a job and returns its stage metrics."""
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def collect_stage_metrics(job) -> list:
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
        # Spark may already have evicted skipped stages from the status store.
        retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return [
            jvm_sc.statusStore().lastStageAttempt(stage_id)
            for stage_id in retained_stage_ids
        ]

    return collect_stage_metrics


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-data code paths by disabling broadcasts and single-task sorts."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(quantiles, "ROWS_PER_SORT", 0)
