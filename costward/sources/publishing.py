"""Commit table changes so that an interrupted job neither loses nor duplicates rows.

New files are first written under ``_staging``. Renaming the staged directory to ``_pending``
commits the change. The remaining steps are renames that are safe to retry, and the next job to open
the table completes them. Replaced files are never deleted: they stay under ``_retired`` for
rollback until the storage retention policy expires them. A commit record under ``_applied`` is used
to detect replayed changes.

Spark and other engines skip directories that start with an underscore, so the table remains a plain
directory of files. Like Spark's own output committer, this requires atomic renames and a single
writer per table.
"""

import json
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from costward.storage import Storage

_PLAN_FILE = "_plan.json"


def new_change_id() -> str:
    """Generate a unique ID that sorts by time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def everything(name: str) -> bool:
    """Match all existing files, so that :meth:`Publisher.publish` overwrites the table."""
    return True


def nothing(name: str) -> bool:
    """Match no existing files, so that :meth:`Publisher.publish` appends to the table."""
    return False


class Publisher:
    """Commits staged files to the table directory at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._storage = Storage(spark, path)
        self._pending = f"{self.path}/_pending"

    def new_staging_path(self) -> str:
        """Return a unique path for staging a change's files."""
        return f"{self.path}/_staging/{new_change_id()}"

    def has_applied(self, change_id: str) -> bool:
        self.finish_pending()
        return self._storage.exists(self.receipt(change_id))

    def applied_changes(self) -> list[str]:
        self.finish_pending()
        return self._storage.names(f"{self.path}/_applied")

    def receipt(self, change_id: str) -> str:
        """Return a change's commit record directory, which holds any non-data files it staged."""
        return f"{self.path}/_applied/{change_id}"

    def publish(
        self,
        staging_path: str,
        should_replace: Callable[[str], bool],
        change_id: str | None = None,
    ) -> None:
        """Commit the files in ``staging_path`` to the table.

        ``should_replace`` is called with the name of each top-level partition directory or part
        file, and matches are moved to ``_retired``. A missing ``staging_path`` is treated as empty.
        """
        self.finish_pending()
        plan = {
            "change_id": change_id or new_change_id(),
            "retire": [
                name for name in self._data_names(self.path) if should_replace(name)
            ],
        }
        self._storage.make_folder(self.path)
        self._storage.write_text(f"{staging_path}/{_PLAN_FILE}", json.dumps(plan))
        self._storage.move(staging_path, self._pending)
        self.finish_pending()

    def finish_pending(self) -> None:
        """Finish applying the pending commit, if there is one."""
        if not self._storage.exists(self._pending):
            return
        plan = json.loads(self._storage.read_text(f"{self._pending}/{_PLAN_FILE}"))
        if plan["retire"]:
            retired_dir = f"{self.path}/_retired/{plan['change_id']}"
            self._storage.make_folder(retired_dir)
            for name in sorted(
                set(plan["retire"]) - set(self._storage.names(retired_dir))
            ):
                self._storage.move(f"{self.path}/{name}", f"{retired_dir}/{name}")
        self._move_contents(self._pending, self.path)
        self._storage.make_folder(f"{self.path}/_applied")
        self._storage.move(self._pending, self.receipt(plan["change_id"]))

    def _move_contents(self, source: str, target: str) -> None:
        """Recursively merge ``source`` into ``target``. Assumes Spark's unique part file names."""
        existing_names = set(self._data_names(target))
        for name in self._data_names(source):
            if name in existing_names:
                self._move_contents(f"{source}/{name}", f"{target}/{name}")
            else:
                self._storage.move(f"{source}/{name}", f"{target}/{name}")

    def _data_names(self, directory: str) -> list[str]:
        """List the part files and partition directories in ``directory``, ignoring all else."""
        names = self._storage.names(directory)
        return [name for name in names if name.startswith("part-") or "=" in name]
