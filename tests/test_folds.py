"""Tests that trials in a cross-validation fold reuse intermediate results, using synthetic data."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from wattloom.models import linear, trees, validation
from wattloom.models.linear import LeastSquares, Ridge
from wattloom.models.trees import Boosting, Forest
from wattloom.models.validation import run_trials
from wattloom.sources.tables import create_small_dataframe

SCHEMA = (
    "slot timestamp_ntz, load_mw double, day_ahead_mw double, lag_1d_mw double, "
    "hour int, weekend int"
)


@pytest.fixture
def examples(spark):
    rows = [
        (
            datetime(year, 5, 1, hour),
            110.0 + 2 * hour,
            100.0 + hour,
            90.0 + hour % 7,
            hour,
            0,
        )
        for year in (2020, 2021)
        for hour in range(24)
    ]
    return create_small_dataframe(spark, rows, SCHEMA).coalesce(1)


def watch(monkeypatch, target, name: str) -> Mock:
    monkeypatch.setattr(target, name, spy := Mock(wraps=getattr(target, name)))
    return spy


def test_fold_is_aggregated_once_for_all_hyperparameters(
    examples, tmp_path, monkeypatch
):
    tree_rows_spy = watch(monkeypatch, trees, "tree_rows")
    moments_spy = watch(monkeypatch, linear.Moments, "of")
    ensembles = [Boosting(trees=1, depth=1), Forest(trees=1, depth=1)]
    trials = run_trials(
        examples, [*ensembles, Ridge(), Ridge(penalty=1)], str(tmp_path)
    ).collect()
    assert (tree_rows_spy.call_count, moments_spy.call_count) == (1, 1)
    assert trials[2].rmse < 1e-6 < trials[3].rmse


def test_validation_year_is_checkpointed_once_and_only_if_needed(
    examples, tmp_path, monkeypatch
):
    checkpoint_spy = watch(monkeypatch, validation, "checkpointed")
    for _ in range(2):
        trials = run_trials(
            examples, [LeastSquares(), Ridge()], str(tmp_path)
        ).collect()
        assert ([trial.test_count for trial in trials], checkpoint_spy.call_count) == (
            [24, 24],
            1,
        )
