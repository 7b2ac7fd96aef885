"""Expanding-window cross-validation: validate on one year after training on all prior years."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import chain, product
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from wattloom.functions.scores import METRIC_NAMES
from wattloom.models.base import Learner, Model, Result, run_concurrently, evaluate
from wattloom.models.examples import VALIDATION_YEARS
from wattloom.models.linear import Ridge, YearlyMoments
from wattloom.models.trees import TreeLearner
from wattloom.sources import files
from wattloom.sources.tables import create_small_dataframe, columns_ddl
from wattloom.sources.workspace import checkpointed

_TRIAL_SCHEMA = (
    "model_name string, hyperparameters string, validation_year int, train_count bigint, "
    f"test_count bigint, {columns_ddl(METRIC_NAMES, 'double')}"
)


@dataclass(frozen=True)
class Fold:
    """One year of validation data, training data from all prior years, and a checksum of both.

    Intermediate results shared across trials are computed on first use and cached.
    """

    year: int
    training: DataFrame
    validation: DataFrame
    train_count: int
    checksum: str
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def fit(self, learner: Learner) -> Model:
        """Fit the learner on this fold's training data."""
        if isinstance(learner, TreeLearner):
            prepare = partial(learner.prepare, self.training, self.train_count)
            return learner.fit_prepared(
                self._once((learner.task, learner.seed), prepare)
            )
        if isinstance(learner, Ridge):
            features = tuple(learner.features)
            moments = self._once(
                features, lambda: YearlyMoments(self.training, features)
            )
            return moments.fit(penalty=learner.penalty)
        return learner.fit(self.training)

    def score(self, model: Model) -> dict:
        """Evaluate a model on this fold's validation data."""
        validation = self._once("validation", lambda: checkpointed(self.validation))
        return evaluate(model.predict(validation))

    def _once(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        lock, cached_compute = self._shared.setdefault(key, (Lock(), cache(compute)))
        with lock:
            return cached_compute()


def run_trials(
    examples: DataFrame,
    learners: Sequence[Learner],
    trial_dir: str,
    years: Sequence[int] = VALIDATION_YEARS,
) -> DataFrame:
    """Evaluate each learner on each fold that has both training and validation examples.

    Each trial is saved to ``trial_dir`` on completion, keyed by a hash of its hyperparameters and
    input data. An interrupted search can therefore resume, and a trial is rerun only if its
    hyperparameters or data have changed.
    """
    spark = examples.sparkSession

    def run_trial_group(job: tuple[list[Learner], Fold]) -> list[dict]:
        group, fold = job
        largest = group[-1]
        fit_largest = cache(lambda: fold.fit(largest))
        records = []
        for learner in group:
            params_json = json.dumps(learner.hyperparameters())
            digest = hashlib.sha256(
                f"{params_json} {fold.checksum}".encode()
            ).hexdigest()[:16]
            path = f"{trial_dir}/{learner.name}-{fold.year}-{digest}.json"
            if not files.exists(spark, path):
                model = (
                    fit_largest()
                    if learner is largest
                    else learner.reuse(fit_largest())
                )
                trial = {
                    "model_name": learner.name,
                    "hyperparameters": params_json,
                    "validation_year": fold.year,
                    "train_count": fold.train_count,
                }
                files.write_json(spark, path, trial | fold.score(model))
            records.append(files.read_json(spark, path))
        return records

    results = run_concurrently(
        spark,
        run_trial_group,
        product(_group_by_shared_fit(learners), _build_folds(examples, years)),
    )
    return create_small_dataframe(
        spark, (trial.values() for trial in chain(*results)), _TRIAL_SCHEMA
    )


def _build_folds(examples: DataFrame, years: Sequence[int]) -> list[Fold]:
    year_col = F.year("slot")
    checksum = bit_xor(xxhash64(*examples.columns))
    yearly_stats = sorted(
        map(tuple, examples.groupBy(year_col).agg(count("*"), checksum).collect())
    )
    return [
        Fold(
            year=year,
            training=examples.where(year_col < year),
            validation=examples.where(year_col == year),
            train_count=sum(row_count for _, row_count, _ in yearly_stats[:index]),
            checksum=str(yearly_stats[: index + 1]),
        )
        for index, (year, _, _) in enumerate(yearly_stats)
        if index and year in years
    ]


def _group_by_shared_fit(learners: Sequence[Learner]) -> list[list[Learner]]:
    """Group ensembles that differ only in tree count, so only the largest needs to be fitted."""
    groups = defaultdict(list)
    for learner in learners:
        is_ensemble = isinstance(learner, TreeLearner)
        group = groups[replace(learner, trees=0) if is_ensemble else learner]
        group.append(learner)
        if is_ensemble:
            group.sort(key=lambda member: member.trees)
    return list(groups.values())
