"""Helpers for measuring the disk usage of Spark temporary files."""

from __future__ import annotations

import os
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from hourbook.scale.checkpoints import get_shared_dir


class TempFileTracker:
    """Track the checkpoint and shuffle files that a local session writes after the tracker is created."""

    def __init__(self, spark: SparkSession):
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        self._folders = [
            urlparse(get_shared_dir(spark)).path,
            *(local_dir.getPath() for local_dir in disk_manager.localDirs()),
        ]
        self._earlier = self._sizes()

    def size(self) -> int:
        """Return the total size in bytes of the tracked files that still exist."""
        return sum(
            size for path, size in self._sizes().items() if path not in self._earlier
        )

    def _sizes(self) -> dict[Path, int]:
        sizes = {}
        for dirpath, _, filenames in (
            entry for root in self._folders for entry in os.walk(root)
        ):
            for path in (Path(dirpath, filename) for filename in filenames):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes
