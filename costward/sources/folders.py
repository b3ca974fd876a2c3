"""List, read and copy a directory's files in Spark tasks, including hidden files.

Spark's built-in readers skip names that start with a dot or an underscore, and fail the whole job
on one unreadable file. These tasks use PyArrow file systems instead and report per-file failures
in an ``error`` column. Files are identified by their ``path`` relative to the directory.
"""

import functools
import hashlib
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costward.storage import Storage
from costward.workspace import materialize, ship_package, create_local_df

BLOCK_BYTES = 16 * 2**20
_LOOK_AHEAD_BYTES = 2**14
_FOLDER = FileType.Directory
_LINE_END = re.compile(rb"\r\n?|\n")
_LISTING_SCHEMA = "path string, is_folder boolean, size_bytes bigint, uploaded_at timestamp, error string"


@dataclass(frozen=True)
class Folder:
    """A directory on a file system accessible to both Spark and PyArrow."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        storage = Storage(spark, path)
        if not storage.is_folder(path):
            raise FileNotFoundError(f"There is no folder at {path}")
        return cls(re.sub("^s3a:", "s3:", storage.uri(path)))

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List all files breadth-first, with their ``path``, ``size_bytes`` and ``uploaded_at``.

        A subdirectory that cannot be listed is returned as a single row with an ``error``.
        """
        level_dfs = []
        dirs_df = create_local_df(spark, [("",)], "path string")
        while not level_dfs or not dirs_df.isEmpty():
            level_dfs.append(
                materialize(_parallel_flat_map(dirs_df, self._entries, _LISTING_SCHEMA))
            )
            dirs_df = level_dfs[-1].where("is_folder").select("path")
        return (
            functools.reduce(DataFrame.union, level_dfs)
            .where("NOT is_folder")
            .drop("is_folder")
        )

    def find_files(self, paths_df: DataFrame) -> DataFrame:
        """Like :meth:`list_files`, but only for ``path`` values naming files in this directory."""
        return materialize(
            _parallel_flat_map(
                paths_df.select("path"), self._entry, _LISTING_SCHEMA
            ).drop("is_folder")
        )

    def read_blocks(self, files_df: DataFrame) -> DataFrame:
        """Read files in blocks, returning one row per ``file_id`` and ``block_start``.

        Each row holds either the ``lines`` that start in the block or an ``error``.
        """
        block_starts = F.explode(
            F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(BLOCK_BYTES))
        )
        blocks_df = files_df.where("size_bytes > 0").select(
            "file_id", "path", block_starts
        )
        read_block = functools.partial(self._block, size=BLOCK_BYTES)
        schema_ddl = (
            "file_id bigint, block_start bigint, lines array<string>, error string"
        )
        return _parallel_flat_map(blocks_df, read_block, schema_ddl)

    def copy_files(self, files_df: DataFrame, target: "Folder") -> None:
        """Copy each ``path`` to ``target`` atomically and idempotently, under a non-hidden name."""
        copy_file = functools.partial(self._copy, target=target)
        _parallel_flat_map(files_df.select("path"), copy_file, "path string").count()

    def locate(self, path: str) -> tuple[FileSystem, str]:
        fs, root = _resolve_file_system(self.uri)
        return fs, f"{root.rstrip('/')}/{path}".removesuffix("/")

    def _entries(self, path: str) -> list[tuple]:
        fs, location = self.locate(path)
        try:
            entries = fs.get_file_info(FileSelector(location, allow_not_found=True))
        except OSError as error:
            return [(f"{path}/", False, None, None, str(error))]
        prefix = f"{path}/" if path else ""
        return [
            (
                prefix + entry.base_name,
                entry.type == _FOLDER,
                entry.size,
                entry.mtime,
                None,
            )
            for entry in entries
        ]

    def _entry(self, path: str) -> list[tuple]:
        # Paths are untrusted input, so reject directory traversal and aliases of other paths.
        if "\0" in path or not {"", ".", ".."}.isdisjoint(path.split("/")):
            return []
        fs, location = self.locate(path)
        try:
            entry = fs.get_file_info(location)
        except OSError as error:
            return [(path, False, None, None, str(error))]
        return [(path, False, entry.size, entry.mtime, None)] if entry.is_file else []

    def _block(self, file_id: int, path: str, start: int, size: int) -> list[tuple]:
        fs, location = self.locate(path)
        try:
            with fs.open_input_file(location) as file:
                read_start = _find_next_line_start(file, start)
                read_end = _find_next_line_start(file, start + size)
                content = file.read_at(read_end - read_start, read_start)
        except OSError as error:
            return [(file_id, start, None, str(error))]
        if not start:
            content = content.removeprefix("\N{BYTE ORDER MARK}".encode())
        lines = [line.decode(errors="replace") for line in content.splitlines()]
        return [(file_id, start, lines, None)]

    def _copy(self, path: str, target: "Folder") -> list[tuple]:
        target_name = (
            hashlib.sha256(path.encode()).hexdigest()[:32]
            + path.rpartition("/")[2][-50:]
        )
        (source_fs, source_path), (target_fs, target_path) = self.locate(
            path
        ), target.locate(target_name)
        if target_fs.get_file_info(target_path).is_file:
            return []
        temp_path = target.locate(f".{uuid.uuid4().hex}")[1]
        with source_fs.open_input_file(
            source_path
        ) as source, target_fs.open_output_stream(temp_path) as sink:
            shutil.copyfileobj(source, sink, BLOCK_BYTES)
        target_fs.move(temp_path, target_path)
        return [(path,)]


@functools.lru_cache(maxsize=8)
def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size."""
    while 0 < position < file.size():
        # Read one extra byte in case a CRLF spans the end of the search range.
        line_end = _LINE_END.search(file.read_at(_LOOK_AHEAD_BYTES + 1, position - 1))
        if line_end and line_end.start() < _LOOK_AHEAD_BYTES:
            return position - 1 + line_end.end()
        position += _LOOK_AHEAD_BYTES
    return min(position, file.size())


def _parallel_flat_map(
    df: DataFrame, func: Callable[..., list[tuple]], schema_ddl: str
) -> DataFrame:
    """Repartition ``df`` across all cores and flat-map ``func`` over its unpacked rows."""
    spark = df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for args in zip(*(column.to_pylist() for column in batch.columns)):
                if rows := func(*args):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    ship_package(spark)
    repartitioned_df = df.repartition(
        spark.sparkContext.defaultParallelism, *df.columns
    )
    return repartitioned_df.mapInArrow(map_batches, schema)
