"""Save and load models with their metadata, so a model can be used from its directory alone."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from wattloom.models.base import Learner, Model
from wattloom.models.baselines import OverallMean, SeasonalMean
from wattloom.models.engineered import LOAD_FEATURES, EngineeredModel, EngineeredRidge
from wattloom.models.linear import LeastSquares, LinearModel, Ridge
from wattloom.models.regions import COORDINATES
from wattloom.models.robust import Robust
from wattloom.models.trees import Boosting, Forest
from wattloom.sources import files

_DESCRIPTION_FILE = "description.json"
_LINEAR_KINDS = {cls.__name__ for cls in (LeastSquares, Ridge, Robust, OverallMean)}
_TREE_KINDS = {cls.__name__: cls for cls in (Forest, Boosting)}


class SavedModel(NamedTuple):
    """A loaded model with its name and input columns.

    All ``features`` must be non-null. The ``nullable`` columns must exist but may contain nulls.
    """

    name: str
    features: list[str]
    model: Model
    nullable: tuple[str, ...] = ()


def save_model(spark: SparkSession, learner: Learner, model: Model, path: str) -> None:
    """Save a model with its type, features and hyperparameters, overwriting any existing model.

    The metadata is cleared first and written last, so a partially written model is never loaded.
    """
    files.write_json(spark, f"{path}/{_DESCRIPTION_FILE}", {})
    model.save(spark, path)
    metadata = {
        "name": learner.name,
        "kind": type(learner).__name__,
        "type": learner.model_type,
        "hyperparameters": learner.hyperparameters(),
    }
    files.write_json(spark, f"{path}/{_DESCRIPTION_FILE}", metadata)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a model from a directory written by :func:`save_model`."""
    metadata_path = f"{path}/{_DESCRIPTION_FILE}"
    if not (
        metadata := files.exists(spark, metadata_path)
        and files.read_json(spark, metadata_path)
    ):
        raise FileNotFoundError(f"{path} holds no finished model.")
    name, kind, params = (metadata[key] for key in ("name", "kind", "hyperparameters"))
    if kind in _LINEAR_KINDS:
        return SavedModel(name, params["features"], LinearModel.load(spark, path))
    if kind in _TREE_KINDS:
        learner = _TREE_KINDS[kind].from_hyperparameters(**params)
        return SavedModel(name, params["features"], learner.load(spark, path))
    if kind == SeasonalMean.__name__:
        return SavedModel(name, params["group_by"], SeasonalMean().load(spark, path))
    if kind == EngineeredRidge.__name__:
        return SavedModel(
            name, list(LOAD_FEATURES), EngineeredModel.load(spark, path), COORDINATES
        )
    raise ValueError(f"{path} holds a model of the unknown kind {kind}.")
