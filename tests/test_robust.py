"""Test Huber and quantile regression against NumPy and exhaustive search on synthetic and sample data."""

import json
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from wattloom.models.robust import Robust, fit_for_losses, huber, quantile
from wattloom.plans.modelling import ROBUST_LOSSES, robust_load_models
from wattloom.plans.modelling_sql import EXAMPLES_CTES

FEATURES = ["day_ahead_mw", "lag_1d_mw", "hour", "weekend"]
QUANTILE_LEVELS = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


def mean_loss(loss_name: str, residuals: np.ndarray) -> float:
    if loss_name == "huber":
        return np.where(
            abs(residuals) <= 50, residuals**2 / 2, 50 * (abs(residuals) - 25)
        ).mean()
    return np.maximum(
        QUANTILE_LEVELS[loss_name] * residuals,
        (QUANTILE_LEVELS[loss_name] - 1) * residuals,
    ).mean()


def reference_irls_fit(
    loss_name: str, design: np.ndarray, loads: np.ndarray
) -> np.ndarray:
    """Fit by standard IRLS, using far more iterations than would be practical on a cluster."""
    weights = np.ones(len(loads))
    for _ in range(1_000):
        coefs = np.linalg.lstsq(
            (design.T * weights) @ design, (design.T * weights) @ loads
        )[0]
        residuals = loads - design @ coefs
        if loss_name == "huber":
            weights = 50 / np.maximum(abs(residuals), 50)
        else:
            weights = abs(QUANTILE_LEVELS[loss_name] - (residuals < 0)) / np.maximum(
                abs(residuals), 1e-5
            )
    return coefs


def build_design_matrix(pdf: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack((np.ones(len(pdf)), pdf[list(features)]))


def get_coefficients(model) -> np.ndarray:
    return np.array([model.intercept, *model.weights.values()])


def generate_noisy_linear_data(size: int, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"a": rng.normal(1_000, 300, size), "b": rng.uniform(0, 24, size)}
    )
    return pdf.assign(load_mw=40 + 0.9 * pdf.a + 3 * pdf.b + rng.normal(0, 30, size))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_models_minimise_loss_and_report_metrics(
    spark, request, tables, tmp_path, caplog
):
    data_dir = request.getfixturevalue(tables)
    examples = run_sql(f"WITH {EXAMPLES_CTES} FROM examples", data_dir).to_pandas()
    design = build_design_matrix(examples, FEATURES)
    loads = examples.load_mw.to_numpy()
    train_mask = (examples.obs_year < 2022).to_numpy()
    rows = robust_load_models(spark, data_dir, str(tmp_path)).collect()
    assert [row.model_name for row in rows] == [
        "huber",
        *QUANTILE_LEVELS,
    ] and "above" not in caplog.text
    for name, *values in rows:
        residuals = loads - design @ values[:5]
        train_residuals = residuals[train_mask]
        test_residuals = residuals[~train_mask]
        losses = [mean_loss(name, train_residuals), mean_loss(name, test_residuals)]
        expected = [
            len(train_residuals),
            len(test_residuals),
            *losses,
            abs(test_residuals).mean(),
            (test_residuals < 0).mean(),
        ]
        assert values[5:] == pytest.approx(expected)

        reference_coefs = reference_irls_fit(
            name, design[train_mask], loads[train_mask]
        )
        min_loss = mean_loss(name, (loads - design @ reference_coefs)[train_mask])
        assert losses[0] <= min_loss * (1 + (1e-5 if name == "huber" else 1e-3))
        metadata = json.loads(
            (tmp_path / name / "model" / "description.json").read_text()
        )
        assert metadata["hyperparameters"]["loss"]["name"] == name
        assert len(pd.read_parquet(tmp_path / name / "predictions")) == len(
            test_residuals
        )


def test_huber_fit_is_robust_to_outliers(spark):
    pdf = generate_noisy_linear_data(2_000)
    clean_coefs = reference_irls_fit(
        "huber", build_design_matrix(pdf, "ab"), pdf.load_mw.to_numpy()
    )
    pdf.loc[::50, "load_mw"] *= 20
    df = spark.createDataFrame(pdf)
    design = build_design_matrix(pdf, "ab")
    robust_coefs = get_coefficients(Robust(huber(50), ("a", "b")).fit(df))
    ols_coefs = np.linalg.lstsq(design, pdf.load_mw)[0]
    assert (
        abs(
            design
            @ (
                robust_coefs
                - reference_irls_fit("huber", design, pdf.load_mw.to_numpy())
            )
        ).mean()
        < 0.5
    )
    assert (
        abs(design @ (robust_coefs - clean_coefs)).mean()
        < 3
        < 300
        < abs(design @ (ols_coefs - clean_coefs)).mean()
    )


def test_quantile_fits_match_exhaustive_search_on_small_dataset(spark):
    pdf = generate_noisy_linear_data(14).assign(
        constant=7.0, twice=lambda pdf: 2 * pdf.a
    )
    features = ("a", "b", "constant", "twice")
    loads = pdf.load_mw.to_numpy()
    models = fit_for_losses(spark.createDataFrame(pdf), features, ROBUST_LOSSES[1:])
    design = build_design_matrix(pdf, "ab")
    index_triples = map(list, combinations(range(len(pdf)), 3))
    candidate_coefs = [
        np.linalg.solve(design[indices], loads[indices]) for indices in index_triples
    ]
    for name, model in zip(QUANTILE_LEVELS, models, strict=True):
        min_loss = min(
            mean_loss(name, loads - design @ coefs) for coefs in candidate_coefs
        )
        residuals = loads - build_design_matrix(pdf, features) @ get_coefficients(model)
        assert mean_loss(name, residuals) == pytest.approx(min_loss, rel=5e-4)
        assert model.weights["constant"] == 0


def test_converges_on_perfect_fit_and_single_example(spark, caplog):
    linear_df = spark.range(5).selectExpr("id AS a", "3 + 2.0 * id AS load_mw")
    for df, expected in ((linear_df, [3, 2]), (linear_df.where("a = 1"), [5, 0])):
        for model in fit_for_losses(df, ["a"], ROBUST_LOSSES):
            assert get_coefficients(model) == pytest.approx(expected)
    assert "above" not in caplog.text


def test_empty_input_returns_only_model_names_and_zero_counts(spark, empty_dir):
    rows = robust_load_models(spark, empty_dir).collect()
    assert {row[1:] for row in rows} == {(None,) * 5 + (0, 0) + (None,) * 4} and len(
        rows
    ) == 4


def test_quantile_rejects_out_of_range_level():
    with pytest.raises(ValueError, match="must fall"):
        quantile(1)
