"""Model store backed by a directory with the ``saved_models`` and ``forest_trees`` tables.

Publishing appends a model's trees, then its single ``saved_models`` row. Readers look up that row
first, so they see the previous model until the new one is complete, even if publishing fails.
Older models are retained for late requests and comparisons. Concurrent publishers are unsupported.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tonewatch.model.classifier import Classifier
from tonewatch.model.forest import MAX_NODES, Forest
from tonewatch.sources import storage, tables

# If ``stop_words`` is null, the model falls back to the directory's ``stop_words`` table.
# ``input_id``, if set, identifies the data and settings that the model was fitted on.
MODEL_SCHEMA = (
    "model_id bigint, saved_at timestamp, class_labels array<string>, idf array<double>, "
    "stop_words array<string>, input_id bigint"
)
TREE_SCHEMA = (
    "tree_id bigint, model_id bigint, tree_no int, nodes array<struct<slot: int, "
    "threshold: double, left_child: int, right_child: int, count_0: bigint, count_1: bigint>>"
)

MAX_VERSIONS = 1_000_000


class ModelError(RuntimeError):
    """The requested model is missing or cannot be used."""


class Version(NamedTuple):
    """A published model version. Versions sort from oldest to newest."""

    saved_at: datetime
    model_id: int


def _get_latest_model(models: DataFrame) -> Row | None:
    return models.orderBy(F.desc("saved_at"), F.desc("model_id")).first()


class ModelStore:
    """Loads and publishes the models under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._models_path = tables.table_path(path, "saved_models")
        self._trees_path = tables.table_path(path, "forest_trees")

    def publications(self) -> DataFrame:
        """Return the ``saved_at`` and ``model_id`` of every published model."""
        return self._models().select(*Version._fields)

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        table = storage.collect_bounded(
            self.publications(), MAX_VERSIONS, "published models"
        )
        return sorted(Version(**row) for row in table.to_pylist())

    def trees(self, model_id: int) -> DataFrame:
        """Return the stored trees for ``model_id``."""
        return self._trees().filter(F.col("model_id") == model_id)

    def load(self, model_id: int | None = None) -> Classifier:
        """Load and validate a model (the latest by default); raise ``ModelError`` on failure."""
        try:
            return self._load(model_id)
        except (
            ValueError,
            storage.SizeLimitError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise ModelError(
                f"the model at {self.path} cannot be loaded: {error}"
            ) from error

    def require_unused(self) -> None:
        """Raise ``FileExistsError`` if the store's path already exists."""
        if storage.exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} already exists and is left as it is")

    def save(self, classifier: Classifier, *, overwrite: bool = False) -> int:
        """Publish ``classifier``, failing if the path exists unless ``overwrite`` is set."""
        if not overwrite:
            self.require_unused()
        return self.publish(classifier)

    def predecessor_of(self, input_id: int) -> int | None:
        """Return the id of the latest model not fitted on ``input_id``, or ``None``."""
        other_models = self._models().filter(~F.col("input_id").eqNullSafe(input_id))
        latest = _get_latest_model(other_models.select(*Version._fields))
        return latest and latest.model_id

    def publish(
        self,
        classifier: Classifier,
        saved_at: datetime | None = None,
        input_id: int | None = None,
    ) -> int:
        """Publish ``classifier`` as the latest model and return its id.

        ``saved_at`` defaults to now. If the latest model already has the given ``input_id``, its id
        is returned and nothing is written, which makes retries idempotent.
        """
        if input_id is not None:
            latest = _get_latest_model(
                self._models().select(*Version._fields, "input_id")
            )
            if latest and latest.input_id == input_id:
                return latest.model_id
        return self.publish_all([(classifier, saved_at)], input_id)[0]

    def publish_all(
        self,
        models: Sequence[tuple[Classifier, datetime | None]],
        input_id: int | None = None,
    ) -> list[int]:
        """Publish a small batch of ``(classifier, saved_at)`` pairs in order and return their ids.

        ``saved_at`` defaults to now. The models share files, so they become visible atomically.
        """
        versions = self.versions()
        # An interrupted publish can leave orphaned trees, whose ids must not be reused.
        max_model_id, max_tree_id = (
            self._trees().agg(F.max("model_id"), F.max("tree_id")).first()
        )
        first_id = (
            max([max_model_id or 0, *(version.model_id for version in versions)]) + 1
        )
        trees = []
        for model_id, (classifier, _) in enumerate(models, first_id):
            first_tree_id = (max_tree_id or 0) + sum(map(len, trees)) + 1
            trees.append(classifier.forest.to_trees(model_id, first_tree_id))
        all_trees = self.spark.createDataFrame(pa.concat_tables(trees), TREE_SCHEMA)
        self._append(all_trees, self._trees_path)
        model_rows = []
        timestamps = [version.saved_at for version in versions[-1:]]
        for model_id, (classifier, saved_at) in enumerate(models, first_id):
            timestamps.append(saved_at or datetime.now(UTC))
            model_row = {
                "model_id": model_id,
                "saved_at": max(timestamps),
                "class_labels": ["0", "1"],
                "idf": classifier.idf,
                "stop_words": classifier.stop_words,
                "input_id": input_id,
            }
            model_rows.append(model_row)
        self._append(
            storage.create_local_dataframe(self.spark, model_rows, MODEL_SCHEMA),
            self._models_path,
        )
        return [model_row["model_id"] for model_row in model_rows]

    def _models(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self._models_path, MODEL_SCHEMA)

    def _trees(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self._trees_path, TREE_SCHEMA)

    @staticmethod
    def _append(df: DataFrame, path: str) -> None:
        df.coalesce(1).write.mode("append").parquet(path)

    def _load(self, model_id: int | None) -> Classifier:
        models = self._models()
        if model_id is not None:
            models = models.filter(F.col("model_id") == model_id)
        model_row = _get_latest_model(models)
        if model_row is None:
            raise ValueError("it has not been published")
        if model_row.class_labels not in (["0", "1"], ["1", "0"]):
            raise ValueError(f"its classes are {model_row.class_labels}, not 0 and 1")
        nodes = self.trees(model_row.model_id).select(
            "tree_no", "tree_id", F.posexplode("nodes").alias("node_no", "node")
        )
        table = storage.collect_bounded(
            nodes.select("tree_no", "tree_id", "node_no", "node.*"),
            MAX_NODES,
            "tree nodes",
        )
        if model_row.class_labels == ["1", "0"]:
            table = table.rename_columns({"count_0": "count_1", "count_1": "count_0"})
        sort_keys = [(name, "ascending") for name in ("tree_no", "tree_id", "node_no")]
        stop_words = model_row.stop_words
        if stop_words is None:
            stop_words = tables.read_stop_words(self.spark, self.path)
        return Classifier(
            stop_words=tuple(stop_words),
            idf=np.array(model_row.idf or [], dtype=np.float64),
            forest=Forest.from_nodes(table.sort_by(sort_keys)),
            model_id=model_row.model_id,
        )
