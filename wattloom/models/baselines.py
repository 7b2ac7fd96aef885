"""Mean-load baselines that other models should outperform."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from wattloom.models.examples import PREDICTION, TARGET
from wattloom.models.linear import LeastSquares
from wattloom.sources.files import read_json, write_json

_HOURS_PER_DAY = 24


def _seasonal_hour_index() -> Column:
    """Return the hour index: 0 to 23 on weekdays and 24 to 47 on weekends."""
    return col("weekend") * _HOURS_PER_DAY + col("hour")


@dataclass(frozen=True)
class OverallMean(LeastSquares):
    """An intercept-only linear model that always predicts the training mean."""

    features: tuple[str, ...] = ()

    name = "overall_mean"
    model_type = "Constant: the mean training load"


@dataclass(frozen=True)
class SeasonalModel:
    """A lookup table of mean loads: 24 weekday hours followed by 24 weekend hours."""

    means: list[float | None]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the ``predicted_mw`` column."""
        means = lit(self.means).cast("array<double>")
        return examples.withColumn(PREDICTION, get(means, _seasonal_hour_index()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the means to ``model.json`` under ``path``."""
        write_json(spark, f"{path}/model.json", asdict(self))


class SeasonalMean:
    """Fits a :class:`SeasonalModel`. Hours with no training data fall back to the overall mean."""

    name = "seasonal_mean"
    model_type = (
        "Lookup table: the mean training load per hour, weekdays and weekends apart"
    )
    is_random = False

    def hyperparameters(self) -> dict:
        """Return the hyperparameters for the model card."""
        return {"group_by": ["hour", "weekend"], "fallback": OverallMean.name}

    def fit(self, train_df: DataFrame) -> SeasonalModel:
        """Compute the mean load for each weekday and weekend hour."""
        hourly_stats = (
            train_df.groupBy(_seasonal_hour_index())
            .agg(F.sum(TARGET), F.count("*"))
            .collect()
        )
        row_count = sum(count for _, _, count in hourly_stats)
        overall_mean = (
            sum(total for _, total, _ in hourly_stats) / row_count
            if row_count
            else None
        )
        means = {hour: total / count for hour, total, count in hourly_stats}
        return SeasonalModel(
            [means.get(hour, overall_mean) for hour in range(2 * _HOURS_PER_DAY)]
        )

    def load(self, spark: SparkSession, path: str) -> SeasonalModel:
        """Load a saved seasonal model."""
        return SeasonalModel(**read_json(spark, f"{path}/model.json"))
