"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import re
from collections.abc import Callable
from contextlib import closing, suppress
from pathlib import Path
from threading import Lock
from time import time
from uuid import uuid4

from pyspark.sql import SparkSession

_RENAME_LOCK = Lock()


class Folder:
    """Hadoop FileSystem wrapper for the directory at a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(path).getFileSystem(hadoop_conf)
        self._path = self._files.makeQualified(self._to_path(path))

    def __str__(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._path.toString()

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(self))
        return self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}")) or []

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary(self) -> str:
        """Create a subdirectory that is deleted on application exit, and return its name."""
        name = f"shoptally-{uuid4().hex}"
        temp_dir = self._child(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return name

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries matching a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def last_number(self, name_fn: Callable[[int], str], last_known: int = 0) -> int:
        """Return the highest consecutive file number, starting from ``last_known``.

        Uses exponential search to avoid listing the directory, so the sequence must have no gaps.
        """
        step = 1
        while self.has(name_fn(last_known + step)):
            last_known, step = last_known + step, 2 * step
        while step := step // 2:
            last_known += step * self.has(name_fn(last_known + step))
        return last_known

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass ones they named and wrote."""
        self._files.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(content)

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists.

        Exactly one concurrent process succeeds on local disks and on file systems where rename
        does not overwrite, such as HDFS. Elsewhere this only holds for threads in one process.
        """
        temp_name = f".{uuid4().hex}.draft"
        uri = self._path.toUri()
        if uri.getScheme() == "file":
            # Some mounts do not support hard links. Any other error recurs in the fallback below.
            with suppress(OSError):
                return _publish_locally(Path(uri.getPath(), name), temp_name, text)
        target = self._child(name)
        temp_path = self._to_path(target.getParent(), temp_name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        with _RENAME_LOCK:
            if not self.has(name) and self._files.rename(temp_path, target):
                return True
        self._files.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"could not create {target}")
        return False

    def hand_over(self, name: str, target: "Folder") -> None:
        """Set a file's modification time to now and move it into ``target``."""
        self._files.setTimes(self._child(name), int(time() * 1000), -1)
        if not self._files.rename(self._child(name), target._child(name)):
            raise OSError(f"could not move {name} to {target}")


def _publish_locally(target: Path, temp_name: str, text: str) -> bool:
    """Atomically create a local file via a hard link, which unlike rename never overwrites."""
    temp_path = target.with_name(temp_name)
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    with temp_path.open("x", encoding="utf-8") as stream:
        stream.write(text)
        stream.flush()
        os.fsync(stream.fileno())
    try:
        os.link(temp_path, target)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
