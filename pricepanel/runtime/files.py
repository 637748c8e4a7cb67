"""Directory listings and small-file I/O on any Hadoop file system configured in Spark."""

import json
import re
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``. Never used for table data I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, _PATH_CLASS)
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system, _ = get_hadoop_fs_and_path(spark, root)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List a directory's entries, sorted, skipping hidden ``.`` and ``_`` names like Spark."""
        statuses = self._system.listStatus(self._path(path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, encoded as in Spark's file listings."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(self._io.toByteArray(stream))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.pending"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.rename(temp_path, path)

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file."""
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, value: Any) -> None:
        """Create a small JSON file atomically, using :meth:`write_bytes`."""
        self.write_bytes(path, json.dumps(value).encode())

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created."""
        self._system.delete(self._path(path), True)
