"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costward.storage import Storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_PACKAGE_ARCHIVE = "costward-sources.zip"
_ship_lock = threading.Lock()
_pending_cleanup: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("to_release")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="costward-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder for the lifetime of the application."""
    parent_dir = shared_folder(spark)
    return Storage(spark, parent_dir).make_temporary_folder(
        parent_dir, f"costward-{purpose}"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    If the package was imported from an archive, it has already been distributed by ``--py-files``.
    """
    package_dir = Path(__file__).parent

    def build_archive() -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        return buffer.getvalue()

    if package_dir.is_dir():
        ship_file(spark, _PACKAGE_ARCHIVE, build_archive, is_code=True)


def ship_file(
    spark: SparkSession,
    name: str,
    get_content: Callable[[], bytes],
    is_code: bool = False,
) -> None:
    """Distribute a file to all executors, unless one with this name has already been added."""
    sc = spark.sparkContext
    # Spark rejects duplicate file names, so prevent two threads from adding the same one.
    with _ship_lock:
        if not any(path.endswith(name) for path in sc.listFiles):
            path = f"{scratch_folder(spark, 'file')}/{name}"
            Storage(spark, path).write_bytes(path, get_content())
            (sc.addPyFile if is_code else sc.addFile)(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    shared_folder(df.sparkSession)
    # Renaming assigns new expression IDs. Without them, a join back to the source can fail.
    checkpointed_df = df.toDF(*df.columns).checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _pending_cleanup.get([]).append((df.sparkSession, checkpoint_path.get()))
    return checkpointed_df


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but store large data as Parquet so later reads prune columns."""
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, "table")
    _pending_cleanup.get([]).append((spark, scratch_dir))
    df.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block. Do not use it afterwards."""
    intermediates: list[tuple[SparkSession, str]] = []
    token = _pending_cleanup.set(intermediates)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for spark, path in intermediates:
            Storage(spark, path).remove_temporary_folder(path)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides; ``spark`` is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf_overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if it is not numeric."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
