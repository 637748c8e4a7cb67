"""Named tree ensembles that share the same features and score a DataFrame together."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from pricepanel.ml.nodes import (
    MAX_NODES,
    binning_from_nodes,
    collect_nodes,
    nodes_from_trees,
    trees_from_nodes,
)
from pricepanel.ml.trees import Binning, Forest, Tree
from pricepanel.runtime.files import HadoopFileSystem, escape_glob_path
from pricepanel.runtime.session import create_local_df
from pricepanel.schema import MODEL_NODES

# A model's bit masks take four bytes per tree per bin and are sent to every task.
MAX_MASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Ensembles:
    """``models`` maps each model name to its trees, keyed by tree number; tree 0 is a constant."""

    categories: Sequence[str]
    numbers: Sequence[str]
    models: dict[str, dict[int, Tree]]

    @classmethod
    def from_nodes(
        cls,
        nodes_df: DataFrame,
        categories: Sequence[str],
        numbers: Sequence[str],
        max_nodes: int = MAX_NODES,
        max_mask_bytes: int = MAX_MASK_BYTES,
    ) -> "Ensembles":
        """Build models from a node table, raising ``ValueError`` if either size limit is exceeded."""
        nodes = collect_nodes(nodes_df, max_nodes)
        models = {}
        for name in sorted({node.model_name for node in nodes}):
            model_nodes = [node for node in nodes if node.model_name == name]
            binning = binning_from_nodes(model_nodes, categories, numbers)
            if (
                4 * binning.n_bins * sum(node.is_root for node in model_nodes)
                > max_mask_bytes
            ):
                raise ValueError(
                    f"model {name} has too many trees and thresholds to broadcast"
                )
            models[name] = trees_from_nodes(model_nodes, binning)
        return cls(categories, numbers, models)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensembles":
        """Load the models written by :meth:`save`."""
        features = HadoopFileSystem(spark, folder).read_json(f"{folder}/features.json")
        nodes_df = spark.read.schema(MODEL_NODES).parquet(
            escape_glob_path(f"{folder}/nodes")
        )
        return cls.from_nodes(nodes_df, features["categories"], features["numbers"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the node table, the feature lists and the vocabularies into a new folder."""
        nodes_df = create_local_df(spark, nodes_from_trees(self.models), MODEL_NODES)
        nodes_df.write.parquet(f"{folder}/nodes")
        features = {
            "categories": self.categories,
            "numbers": self.numbers,
            "vocabularies": {
                feature: self.vocabulary(feature) for feature in self.categories
            },
        }
        HadoopFileSystem(spark, folder).write_json(f"{folder}/features.json", features)

    @property
    def features(self) -> list[str]:
        """The names of the input feature columns."""
        return [*self.categories, *self.numbers]

    @cached_property
    def packed(self) -> dict[str, tuple[Binning, Forest]]:
        """The binning and packed forest that executors need to score each model."""
        trees_by_model = {
            name: list(model.values()) for name, model in self.models.items()
        }
        return {
            name: (trees[0].binning, Forest.of(trees))
            for name, trees in trees_by_model.items()
        }

    def vocabulary(self, feature: str) -> list[str]:
        """Return the known categories of ``feature``. Unseen categories are scored as missing."""
        vocabs = (binning.vocabularies[feature] for binning, _ in self.packed.values())
        return sorted(set().union(*vocabs))

    def predict(self, df: DataFrame, model_names: Sequence[str] = ()) -> DataFrame:
        """Add a prediction column named after each model in ``model_names`` (default: all models).

        Rows are scored in Arrow batches, without a shuffle. Only the feature columns leave the JVM.
        """
        features = self.features
        packed = {name: self.packed[name] for name in model_names or self.models}

        @arrow_udf(", ".join(f"{name} double" for name in packed))
        def score_trees(*columns: pa.Array) -> pa.Array:
            batch = dict(zip(features, columns))
            predictions = [
                forest.predict(binning.encode(batch))
                for binning, forest in packed.values()
            ]
            return pa.StructArray.from_arrays(predictions, list(packed))

        scored_df = df.withColumn("_scores", score_trees(*features))
        return scored_df.select("*", "_scores.*").drop("_scores")
