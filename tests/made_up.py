"""Builders for small synthetic test inputs. ``grr`` is a placeholder for a toxic word."""

import json
import random
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonewatch.model.classifier import Classifier
from tonewatch.model.forest import Forest
from tonewatch.model.settings import ModelSettings
from tonewatch.sources import storage, tables

SMALL_MODEL_SETTINGS = ModelSettings(
    ("the",), num_features=64, num_trees=20, max_depth=3
)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on a fixed date."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def naive_timestamp_at(hours: float) -> datetime:
    """Return ``timestamp_at(hours)`` as a naive datetime, matching ``comparing.sorted_rows``."""
    return timestamp_at(hours).replace(tzinfo=None)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    schema = tables.SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    return storage.create_local_dataframe(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def make_request(
    request_id: int, text: str | None, hours: float = 1, user_id: int = 1
) -> tuple:
    """Build a ``predict_requests`` row with no delivery delay. ``text=None`` makes it invalid."""
    return (
        request_id,
        user_id,
        timestamp_at(hours),
        timestamp_at(hours),
        json.dumps({"text": text}),
    )


def make_comment_rows(count: int = 300, toxic_share: float = 0.5) -> list[tuple]:
    """Generate easily separable ``labelled_comments`` rows, evenly spaced over one day."""
    rng = random.Random(7)
    filler = ["the", "sun", "rain", "road", "tree", "lamp", "fish", "bell"]
    keywords_by_label = [["yay", "hug", "joy", "wow"], ["grr", "boo", "ugh", "bah"]]
    rows = []
    for n in range(count):
        label = int(rng.random() < toxic_share)
        text = " ".join(
            rng.choices(filler, k=4) + rng.choices(keywords_by_label[label], k=3)
        )
        rows.append((7 * n, text, label, timestamp_at(24 * n / count)))
    return rows


def make_comments_df(
    spark: SparkSession, count: int = 300, toxic_share: float = 0.5
) -> DataFrame:
    """Return the output of ``make_comment_rows`` as a DataFrame."""
    return make_df(spark, "labelled_comments", make_comment_rows(count, toxic_share))


def make_keyword_model(word: str, num_features: int = 1000) -> Classifier:
    """Build a decision stump that scores 0.9 for texts containing ``word`` and 0.2 otherwise."""
    feature_index = HashingTF(numFeatures=num_features).indexOf(word)
    forest = Forest.of_roots(np.array([9.0]), np.array([11.0])).split(
        leaves=np.array([0]),
        slot=np.array([feature_index]),
        threshold=np.array([0.5]),
        right_normal=np.array([1.0]),
        right_toxic=np.array([9.0]),
    )
    return Classifier(("the",), np.ones(num_features), forest)
