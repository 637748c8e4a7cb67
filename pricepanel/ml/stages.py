"""Base classes that add ``pyspark.ml`` params and persistence to the estimators and models."""

from dataclasses import astuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from pricepanel.ml.boosting import BoostingConfig
from pricepanel.sources.stored import Commit, VersionStore


def declare_param(name: str, doc: str, converter=TypeConverters.toInt) -> Param:
    """Declare a class-level ``Param`` for a pipeline stage."""
    return Param(Params._dummy(), name, doc, converter)


def _to_optional_int(value) -> int | None:
    return None if value is None else TypeConverters.toInt(value)


class BoostingParams(Params):
    """Exposes the fields of :class:`BoostingConfig` as params for hyperparameter tuning."""

    rounds = declare_param("rounds", "trees per model")
    learningRate = declare_param(
        "learningRate", "share of each tree to use", TypeConverters.toFloat
    )
    maxDepth = declare_param(
        "maxDepth", "most levels of a tree, or None", _to_optional_int
    )
    maxLeaves = declare_param("maxLeaves", "most leaves of a tree")
    minLeafRows = declare_param("minLeafRows", "fewest rows in a leaf")
    maxBins = declare_param("maxBins", "most bins of a feature")
    overlap = declare_param(
        "overlap", "grow successive trees together", TypeConverters.toBoolean
    )

    @property
    def settings(self) -> BoostingConfig:
        """The current param values as a :class:`BoostingConfig`."""
        return BoostingConfig(*map(self.getOrDefault, self._boosting_params()))

    @settings.setter
    def settings(self, settings: BoostingConfig) -> None:
        for param, value in zip(
            self._boosting_params(), astuple(settings), strict=True
        ):
            self.set(param, value)

    def _boosting_params(self) -> list[Param]:
        tree_params = [self.maxDepth, self.minLeafRows, self.maxBins]
        return [
            self.rounds,
            self.learningRate,
            *tree_params,
            self.overlap,
            self.maxLeaves,
        ]


class BoostedEstimator(
    Estimator, BoostingParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for boosting estimators. ``progress_dir`` is run-specific and is not persisted."""

    def __init__(self, settings: BoostingConfig, progress_dir: str | None):
        super().__init__()
        self.settings = settings
        self.progress_dir = progress_dir


class BoostedModel(Model, BoostingParams, MLReadable, MLWritable):
    """Base class for models persisted with their params, standalone or in a ``PipelineModel``.

    Saving to the same path again adds a version; loading reads the latest complete version.
    """

    def write(self, commit: Commit | None = None) -> MLWriter:
        """Return the writer used by ``save``. If given, ``commit`` controls when it publishes."""
        return _BoostedModelWriter(self, commit)

    @classmethod
    def read(cls, commit: Commit | None = None) -> MLReader:
        """Return the reader used by ``load``. It can also read a model staged in ``commit``."""
        return _BoostedModelReader(cls, commit)

    def _save_data(self, spark: SparkSession, folder: str) -> None:
        raise NotImplementedError

    @classmethod
    def _load_data(cls, spark: SparkSession, folder: str) -> "BoostedModel":
        raise NotImplementedError


class _BoostedModelWriter(MLWriter):
    def __init__(self, model: BoostedModel, commit: Commit | None):
        super().__init__()
        self._model, self._commit = model, commit

    def saveImpl(self, path: str) -> None:
        model = self._model
        store = VersionStore(self.sparkSession, path, commit=self._commit)
        param_values = {
            param.name: value for param, value in model.extractParamMap().items()
        }
        with store.adding() as version:
            model._save_data(self.sparkSession, version.path)
            version.notes.update(uid=model.uid, params=param_values)
        # Spark's pipeline reader uses this metadata to find the class that loads the stage.
        if not store.files.exists(f"{path}/metadata"):
            class_name = f"{type(model).__module__}.{type(model).__name__}"
            store.files.write_json(f"{path}/metadata", {"class": class_name})


class _BoostedModelReader(MLReader):
    def __init__(self, kind: type[BoostedModel], commit: Commit | None):
        super().__init__()
        self._kind, self._commit = kind, commit

    def load(self, path: str) -> BoostedModel:
        version = VersionStore(self.sparkSession, path, commit=self._commit).current()
        model = self._kind._load_data(self.sparkSession, version.path)
        model._resetUid(version.notes.get("uid", model.uid))
        return model._set(**version.notes.get("params", {}))
