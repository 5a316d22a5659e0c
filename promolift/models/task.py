"""Training task definitions: the label, feature, key and weight columns for a model."""

from collections.abc import Sequence
from dataclasses import dataclass

from promolift.schemas import ALL_FEATURES, RUN_KEY


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""

    def __init__(self):
        super().__init__("No rows are left to fit a model to")


@dataclass(frozen=True)
class TrainingTask:
    """A supervised task that predicts the ``label`` column from ``features``. ``key`` uniquely identifies a row.

    Tree models also accept a ``weight`` column of sample weights for the loss.
    """

    label: str
    features: Sequence[str] = ALL_FEATURES
    key: Sequence[str] = RUN_KEY
    weight: str | None = None

    def __post_init__(self):
        if self.label in self.features:
            raise ValueError(f"{self.label} cannot be both the label and a feature")


# Predicts whether an offer lifts a member's spend above the threshold.
SUCCESS_TASK = TrainingTask("binary_lift")
