"""Model cards recording a model's type, hyperparameters, metrics and recommendation."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wattloom.functions.scores import METRIC_NAMES
from wattloom.models.base import Learner
from wattloom.models.examples import FIRST_TEST_YEAR, TARGET
from wattloom.sources.files import write_yaml


def lowest(errors: Mapping[str, float | None]) -> str | None:
    """Return the name with the lowest error, breaking ties by name, or None if none is scored."""
    candidates = [(error, name) for name, error in errors.items() if error is not None]
    return min(candidates)[1] if candidates else None


def conclusion(model_name: str, errors: Mapping[str, float | None], metric: str) -> str:
    """Summarise how a model's error compares with those of all evaluated models."""
    best, error = lowest(errors), errors[model_name]
    if error is None:
        return f"Not assessed: there were too few examples for a {metric}."
    if len(errors) == 1:
        return (
            f"Its {metric} is {error:.1f} MW. Compare it with other models before use."
        )
    if model_name == best:
        return (
            f"Recommended: no other model tried beats its {metric} of {error:.1f} MW."
        )
    return f"Prefer {best}: its {metric} is {errors[best]:.1f} MW, against {error:.1f} MW here."


def save_model_card(
    spark: SparkSession,
    path: str,
    learner: Learner,
    train_count: int,
    metrics: dict,
    recommendation: str,
) -> None:
    """Save a model card as YAML, overwriting any existing one. ``metrics`` are for the test set."""
    card = {
        "name": learner.name,
        "type": learner.model_type,
        "target": TARGET,
        "hyperparameters": learner.hyperparameters(),
        "data": {
            "first_test_year": FIRST_TEST_YEAR,
            "train_count": train_count,
            "test_count": metrics["test_count"],
        },
        "scores": {name: metrics[name] for name in METRIC_NAMES},
        "conclusions": recommendation,
    }
    write_yaml(spark, path, card)
