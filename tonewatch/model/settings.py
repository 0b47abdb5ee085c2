"""Configurable settings for a training run."""

from dataclasses import dataclass

from tonewatch.functions.buckets import SEED
from tonewatch.model.forest import MAX_DEPTH

NUM_FEATURES = 20_000

# A model includes one IDF weight per feature, so this limits the size of the broadcast.
MAX_FEATURES = 1 << 22

# The cost of ``sparse`` scales with the number of terms; ``mllib`` stores four bytes per row per
# feature.
TRAINERS = ("sparse", "mllib")


@dataclass(frozen=True)
class ModelSettings:
    """Text settings and forest hyperparameters. The defaults match the production model."""

    stop_words: tuple[str, ...]
    num_features: int = NUM_FEATURES
    num_trees: int = 100
    max_depth: int = 15
    seed: int = SEED
    trainer: str = "sparse"

    def __post_init__(self) -> None:
        if not 1 <= self.num_features <= MAX_FEATURES:
            raise ValueError(f"num_features must lie between 1 and {MAX_FEATURES}")
        if self.num_trees < 1:
            raise ValueError("num_trees must be at least 1")
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
        if self.trainer not in TRAINERS:
            raise ValueError(f"trainer must be one of {TRAINERS}")

    def parameters(self) -> dict[str, int]:
        """Return the hyperparameters recorded in the run log."""
        return {
            "num_features": self.num_features,
            "num_trees": self.num_trees,
            "max_depth": self.max_depth,
        }
