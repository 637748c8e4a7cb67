"""Make the library importable in tasks, even when it is not installed on the executors."""

import io
import zipfile
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from pricepanel.runtime.files import get_hadoop_fs_and_path
from pricepanel.runtime.workspace import ScratchFolder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package sources to the executors via shared storage, once per application.

    Call this before building a plan that runs Python code. It is a no-op if the package was
    already loaded from an archive, for example with ``--py-files``.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    fs, path = get_hadoop_fs_and_path(
        spark, f"{ScratchFolder(spark, 'code').path}/corpus-operators.zip"
    )
    with closing(fs.create(path)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.makeQualified(path).toUri().toString())
    _shipped_contexts.add(spark.sparkContext)
