"""Column expressions that map a toxicity probability to a class, label and response fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring service labels and display captions for predicted classes.
TOXIC_LABEL = "Toxic comment"
NORMAL_LABEL = "Normal comment"
TOXIC_CAPTION = "негативный"
NORMAL_CAPTION = "позитивный"

# The largest probability that still rounds to 0.5 at three decimal places.
SERVICE_CUT = 0.5005


def predicted_class(score: Column) -> Column:
    """Return 1 (toxic) if the score exceeds 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


def is_flagged(score: Column) -> Column:
    """Apply the service threshold: toxic only if the score rounded to three places exceeds 0.5."""
    return score > SERVICE_CUT


def service_label(score: Column) -> Column:
    """Return the service label for a score, or null if the score is null."""
    return F.when(is_flagged(score), TOXIC_LABEL).when(score.isNotNull(), NORMAL_LABEL)


def class_caption(prediction: Column) -> Column:
    """Return the display caption for a predicted class, or null if the class is null."""
    return F.when(prediction == 1, TOXIC_CAPTION).when(prediction == 0, NORMAL_CAPTION)


def round_for_response(probability: Column) -> Column:
    """Round a probability to the three decimal places used in responses."""
    return F.bround(probability, 3)


def round_for_comparison(score: Column) -> Column:
    """Round to nine decimal places so that floating-point summation order does not break ties."""
    return F.round(score, 9)


def response_columns(score: Column) -> list[Column]:
    """Build the ``normal_probability``, ``hate_probability`` and ``label`` response columns."""
    return [
        round_for_response(1 - score).alias("normal_probability"),
        round_for_response(score).alias("hate_probability"),
        service_label(score).alias("label"),
    ]
