"""Split comments into training and test sets in a single pass, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.buckets import SEED, digest_bucket, random_fraction
from tonewatch.operators import labels

TRAIN_SHARE = 0.8
BUCKETS = 10_000


def _split_name(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def split_randomly(
    comments: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign ``side`` at random per ``comment_id``; duplicate texts may get different splits."""
    random_value = random_fraction("comment_id", seed=seed)
    return comments.withColumn("side", _split_name(random_value < train_share))


def by_text(
    comments: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` and ``side`` based on a hash of the text.

    Duplicate texts go to the same split, which prevents train/test leakage, and assignments stay
    stable as the dataset grows.
    """
    bucketed = comments.withColumn("bucket", digest_bucket("content", BUCKETS, seed))
    return bucketed.withColumn(
        "side", _split_name(F.col("bucket") < round(train_share * BUCKETS))
    )


def train_test_split(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the usable comments as (train, test), using the default split by text hash."""
    split_df = by_text(labels.filter_usable(comments))
    is_train = F.col("side") == "train"
    columns = comments.columns
    return split_df.filter(is_train).select(columns), split_df.filter(~is_train).select(
        columns
    )


def with_fold(comments: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigning duplicate texts to the same fold."""
    return comments.withColumn("fold", digest_bucket("content", n_folds, seed))
