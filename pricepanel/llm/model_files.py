"""Store a model's arrays in a versioned folder on any file system that Spark can access.

Nothing is pickled, so loading a model cannot execute arbitrary code.
"""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from pricepanel.sources.stored import VersionStore

_ARRAYS_FILE = "arrays.npz"


def save_arrays(
    spark: SparkSession,
    folder: str,
    kind: str,
    arrays: Mapping[str, np.ndarray],
    **notes,
) -> None:
    """Save ``arrays`` and JSON metadata (``notes``) as the current model, tagged with ``kind``."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    store = VersionStore(spark, folder)
    with store.adding() as version:
        store.files.write_bytes(f"{version.path}/{_ARRAYS_FILE}", buffer.getvalue())
        version.notes.update(notes, kind=kind)


def load_arrays(
    spark: SparkSession, folder: str, kind: str
) -> tuple[dict[str, np.ndarray], dict]:
    """Load the arrays and metadata of the folder's current model, which must match ``kind``."""
    store = VersionStore(spark, folder)
    version = store.current()
    if version.notes.get("kind") != kind:
        raise ValueError(f"{folder} holds no {kind} model")
    buffer = io.BytesIO(store.files.read_bytes(f"{version.path}/{_ARRAYS_FILE}"))
    with np.load(buffer, allow_pickle=False) as arrays:
        return dict(arrays), version.notes
