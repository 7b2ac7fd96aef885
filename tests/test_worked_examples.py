"""Edge-case tests for queries, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.tables import (
    HALF_HOUR,
    make_export_lines,
    make_reading,
    make_series,
    update,
    write_tables,
)
from wattloom.catalog import all_queries

MONDAY = datetime(2020, 6, 1)
DAY = timedelta(days=1)
A = "grid_final_2020_a.xls"
B = "grid_final_2020_b.xls"


def slot(index: int) -> datetime:
    return MONDAY + index * HALF_HOUR


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on given tables and collects selected columns, sorted."""

    def run_query(
        query_name: str, columns: str = "*", where: str = "true", **tables: list[dict]
    ) -> list:
        result_df = all_queries()[query_name](spark, write_tables(tmp_path, **tables))
        selected_df = result_df.where(where).select(*columns.split())
        return selected_df.orderBy(*selected_df.columns).collect()

    return run_query


def test_interpolation_fills_gap_of_12_slots_but_not_13(answer):
    rows = make_series(MONDAY, [100.0, *[None] * 12, 230.0, *[None] * 13, 5.0])
    interpolated = [(slot(i), 100 + 10 * i, 0 < i < 13) for i in range(14)]
    actual = answer("impute_interpolate", "slot load_mw imputed", grid_readings=rows)
    assert actual == [*interpolated, (slot(27), 5, False)]
    assert answer("series_gaps", grid_readings=rows) == [
        (1, slot(1), slot(12), 12, 100, 230),
        (1, slot(14), slot(26), 13, 230, 5),
    ]


def test_forward_fill_does_not_backfill_or_cross_sites(answer):
    rows = [
        make_reading(slot(i), 1.0, gas_mw=gas)
        for i, gas in ((9000, None), (0, None), (1, 4.0))
    ]
    rows += [
        make_reading(slot(2), None, gas_mw=9.0),
        make_reading(slot(3), 1.0, site=2),
    ]
    actual = answer(
        "impute_forward_fill", "slot gas_mw filled_count", grid_readings=rows
    )
    assert actual == [
        (slot(0), None, 0),
        (slot(1), 4, 0),
        (slot(3), None, 0),
        (slot(9000), 4, 1),
    ]


def test_imputation_prefers_site_median_over_global_median(answer):
    rows = [
        make_reading(MONDAY + i * DAY, 1.0, gas_mw=gas)
        for i, gas in enumerate([2.0, 5.0, None])
    ]
    rows += [
        make_reading(MONDAY, 1.0, site=2, gas_mw=50.0),
        *make_series(MONDAY, [1.0, 1.0], site=3),
    ]
    columns = "site_id filled_value basis"
    gas_filter = "column_name = 'gas_mw'"
    actual = answer("impute_seasonal_median", columns, gas_filter, grid_readings=rows)
    assert actual == [(1, 3.5, "site"), (3, None, "none"), (3, 5, "all")]


def test_stuck_readings_require_six_consecutive_equal_loads(answer):
    rows = (
        make_series(slot(-8), [7.0] * 5 + [0.0] * 6 + [7.0] * 3 + [None] + [7.0] * 3)
        * 2
    )
    assert answer("stuck_readings", grid_readings=rows) == [
        (1, slot(-3), slot(2), 6, 0)
    ]


def test_load_on_iqr_bound_is_not_an_outlier(answer):
    rows = make_series(MONDAY, [-5.0, 10.0, 15.0, 20.0, 35.25])
    assert answer("load_outliers", grid_readings=rows) == [
        (1, slot(4), 12, 35.25, -5, 35, "high")
    ]


def test_peak_ties_are_broken_by_earliest_slot(answer):
    rows = [*make_series(MONDAY, [5.0] * 12), make_reading(slot(11), 1.0, site=2)]
    actual = answer(
        "peak_loads", "peak_rank slot load_mw site_count", grid_readings=rows
    )
    assert actual == [(1, slot(11), 6, 2), *((i + 2, slot(i), 5, 1) for i in range(9))]


def test_last_histogram_bin_includes_maximum(answer):
    rows = make_series(MONDAY, [0.0, 4.75, 5.0, 95.0, 100.0])
    assert answer(
        "measure_histograms", where="value_count > 0", grid_readings=rows
    ) == [
        ("load_mw", 0, 0, 5, 2),
        ("load_mw", 1, 5, 10, 1),
        ("load_mw", 19, 95, 100, 2),
    ]


def test_distinct_values_are_ordered_by_first_occurrence(answer):
    rows = [make_reading(MONDAY, 1.0, gas_mw=gas) for gas in (3.0, 3.0, None, 1.0, 2.0)]
    columns = "appearance value_number value_count"
    gas_filter = "column_name = 'gas_mw'"
    actual = answer("distinct_values", columns, gas_filter, grid_readings=rows)
    assert actual == [(1, 3, 2), (2, 1, 1), (3, 2, 1)]


def test_distribution_shift_compares_only_consecutive_years(answer):
    loads_by_year = {2018: [1.0, 2.0, 2.0, 3.0], 2019: [2.0, 6.0], 2021: [9.0]}
    rows = [
        row
        for year, loads in loads_by_year.items()
        for row in make_series(datetime(year, 1, 1), loads)
    ]
    assert answer("distribution_shift", grid_readings=rows) == [
        ("load_mw", 2019, 2, 4, 4, 2, 0.5)
    ]


@pytest.mark.parametrize("spike", [1e9, 1e12, 3.4e38])
def test_correlation_ignores_spike_paired_with_null(answer, spike):
    loads, gas = (
        np.random.default_rng(0).multivariate_normal([900, 50], [[9, 5], [5, 4]], 100).T
    )
    rows = [
        make_reading(MONDAY, load_mw, gas_mw=gas_mw)
        for load_mw, gas_mw in [*zip(loads, gas), (spike, None)]
    ]
    actual = answer("correlation_matrix", where="pair_count > 0", grid_readings=rows)
    assert actual == [
        ("load_mw", "gas_mw", 100, pytest.approx(np.corrcoef(loads, gas)[0, 1]))
    ]


def test_rolling_weekly_mean_stays_accurate_after_two_spikes(answer):
    loads = [3.4e38, *[100.0] * 400, 999_999_999.0, *[100.0] * 5]
    actual = answer(
        "trend_features", "slot mean_7d_mw", grid_readings=make_series(MONDAY, loads)
    )
    expected = [np.mean(loads[max(0, i - 336) : i]) for i in range(1, len(loads))]
    assert [mean for _, mean in actual[1:]] == pytest.approx(expected)


def test_recursive_forecast_uses_predictions_as_lags(answer):
    loads = np.random.default_rng(1).uniform(50, 150, 49).tolist()
    while len(loads) < 148:
        loads.append(3 + 0.5 * loads[-1] + 0.75 * loads[-48] - 0.25 * loads[-49])
    rows = make_series(MONDAY, loads[:100]) + make_series(MONDAY, loads[:48], site=2)
    expected = [(1, i - 99, slot(i), pytest.approx(loads[i])) for i in range(100, 148)]
    assert answer("recursive_forecast", grid_readings=rows) == expected


def test_r2_penalises_biased_forecast(answer):
    rows = [make_reading(MONDAY, load, day_ahead_mw=load + 2) for load in (1.0, 3.0)]
    actual = answer("forecast_metrics", grid_readings=rows)
    assert actual == [(2020, "day_ahead_mw", 2, 2, 2, 4, 2, -3)]


def test_forecast_interval_bounds_are_inclusive(answer):
    rows = [
        make_reading(MONDAY + i * DAY, float(i), day_ahead_mw=0.0) for i in range(1, 22)
    ]
    rows += [
        make_reading(datetime(2022, 1, i), float(i), day_ahead_mw=0.0)
        for i in (1, 2, 20, 21)
    ]
    assert answer("forecast_intervals", grid_readings=rows) == [
        (0, 21, 2, 20, 4, 2, 0.5)
    ]


def test_forecasts_with_equal_errors_share_a_rank(answer):
    rows = [make_reading(slot(0), 6.0), make_reading(slot(47), 8.0)]
    rows += [make_reading(slot(48), 10.0, day_ahead_mw=12.0, same_day_mw=11.0)]
    columns = "forecast_rank forecast_name relative_rmse"
    assert answer("compare_forecasts", columns, grid_readings=rows) == [
        (1, "same_day_mw", 0.25),
        (2, "day_ahead_mw", 0.5),
        (2, "previous_slot", 0.5),
        (4, "previous_day", 1),
    ]


def test_autocorrelation_requires_at_least_ten_pairs(answer):
    actual = answer(
        "load_autocorrelation", grid_readings=make_series(MONDAY, [1.0, 3.0] * 6)
    )
    assert actual == [(1, 1, 11, pytest.approx(-1)), (1, 2, 10, pytest.approx(1))]


def test_duplicate_slots_are_detected_across_date_formats(answer):
    rows = [
        make_reading(MONDAY, 4.0),
        make_reading(MONDAY, 6.0, obs_date="01/06/2020"),
        make_reading(MONDAY, 4.0),
    ]
    assert answer("repeated_slots", grid_readings=rows) == [
        (1, MONDAY, 3, 2, 0, 6, 4, 5)
    ]


def test_dropped_rows_are_grouped_by_time_category(answer):
    rows = [
        make_reading(MONDAY, 1.0),
        make_reading(MONDAY, None, obs_time="00:15", gas_mw=0.0),
    ]
    rows += [make_reading(MONDAY, np.nan, obs_date="?", obs_time=None)]
    assert answer("dropped_rows_audit", grid_readings=rows) == [
        (0, "other", 0, 1, 0),
        (2020, "half_hour", 1, 0, 0),
        (2020, "quarter_hour", 0, 1, 1),
    ]


def test_string_measures_are_aggregated_only_when_numeric(answer):
    raw_values = [" 14", "1e1", "-4", "ND", "nd", "12,5", None]
    rows = [
        make_reading(MONDAY, 1.0, gas_mw=40.0, gas_cogen=value, trade_spain=value)
        for value in raw_values
    ]
    trade = answer("border_trade", where="border = 'trade_spain'", grid_readings=rows)
    assert trade == [(2020, "trade_spain", 12, 2, 10, 1, 4)]
    breakdown = answer("technology_breakdown", grid_readings=rows)
    assert breakdown == [(2020, "gas_cogen", "gas_mw", 3, 10, 60, 1 / 6)]
    cogen_filter = "column_name = 'gas_cogen'"
    tokens = answer("non_numeric_tokens", "token", cogen_filter, grid_readings=rows)
    assert tokens == [("12,5",), ("ND",), ("nd",)]
    availability = answer("yearly_availability", where=cogen_filter, grid_readings=rows)
    assert availability == [(2020, "gas_cogen", 1, 3, 1, 2, 3 / 7, date(2020, 6, 1))]


def test_co2_rate_is_weighted_by_production(answer):
    rows = [make_reading(MONDAY, 1.0, gas_mw=10.0, bio_mw=20.0, co2_rate=100.0)]
    rows += [
        make_reading(MONDAY, 1.0, wind_mw=10.0, co2_rate=20.0),
        make_reading(MONDAY, 1.0, gas_mw=99.0),
    ]
    assert answer("co2_emissions", grid_readings=rows) == [(2020, 6, 2, 20, 1.6, 80)]


def test_load_duration_curve_pools_readings_across_sites(answer):
    rows = make_series(MONDAY, [5.0, -1.0, 9.0]) + make_series(MONDAY, [5.0], site=2)
    assert answer("load_duration_curve", grid_readings=rows) == [
        ("North", -1, 0.5, 2, 1),
        ("North", 5, 1, 1.5, 0.75),
        ("North", 9, 0.5, 0.5, 0.25),
    ]


def test_yearly_mix_ranks_ties_equally_and_reports_previous_share(answer):
    rows = [make_reading(datetime(2019, 1, 1), 1.0, gas_mw=3.0, wind_mw=1.0)]
    rows += [make_reading(MONDAY, 1.0, gas_mw=4.0, wind_mw=4.0, oil_mw=2.0)]
    columns = "source_rank source_name mix_share prev_share"
    production_filter = "obs_year = 2020 AND mwh > 0"
    actual = answer("yearly_mix_change", columns, production_filter, grid_readings=rows)
    assert actual == [
        (1, "gas_mw", 0.4, 0.75),
        (1, "wind_mw", 0.4, 0.25),
        (3, "oil_mw", 0.2, 0),
    ]


def test_source_trend_weights_days_equally(answer):
    rows = [
        *make_series(MONDAY, [1.0] * 5, gas_mw=2.0),
        make_reading(MONDAY + 4 * DAY, 1.0, gas_mw=10.0),
    ]
    actual = answer("source_trends", grid_readings=rows)
    assert actual == [("North", "gas_mw", 2, 6, pytest.approx(730.5))]


def test_site_coverage_and_load_ramps(answer):
    rows = make_series(MONDAY, [10.0, 14.0, *[1.0] * 46, 20.0, 12.0, *[None] * 9, 1.0])
    coverage = answer("site_coverage", grid_readings=rows)
    assert coverage == [(1, 2020, MONDAY, slot(59), 51, 0.85, 2, 1)]
    ramps = answer("load_ramps", where="half_hour = 1", grid_readings=rows)
    assert ramps == [("summer", 1, 2, -2, 6, -8, 4)]


def test_residual_load_is_computed_at_area_level(answer):
    rows = [
        *make_series(MONDAY, [10.0, 2.0], wind_mw=4.0),
        make_reading(MONDAY, 4.0, site=2, solar_mw=6.0),
    ]
    assert answer("renewable_share", grid_readings=rows) == [
        ("North", 2020, 8, 7, 0.875, 4, 0.5)
    ]


def test_update_with_lower_status_precedence_is_ignored(answer):
    versions = [
        (10, "temps réel"),
        (13, "consolidé"),
        (11, "temps réel"),
        (13, "définitif"),
    ]
    rows = [
        update(i, MONDAY, load, status, i * DAY)
        for i, (load, status) in enumerate(versions)
    ]
    columns = "update_id version_no valid_to change_mw"
    history = answer("revision_history", columns, reading_updates=rows * 2)
    assert history == [
        (0, 1, MONDAY + DAY, None),
        (1, 2, MONDAY + 3 * DAY, 3),
        (3, 3, None, 0),
    ]
    sizes = answer("revision_sizes", "status changed_count bias", reading_updates=rows)
    assert sizes == [("consolidé", 0, 0), ("temps réel", 1, -2)]


def test_point_in_time_features_respect_one_hour_arrival_cutoff(answer):
    cutoff = timedelta(hours=23)
    rows = [
        update(1, MONDAY, 10.0),
        update(2, MONDAY, 11.0, "consolidé", cutoff),
        update(3, MONDAY, 12.0, "définitif", cutoff + timedelta(microseconds=1)),
        update(4, slot(46), 20.0, delay=timedelta(0)),
        update(5, slot(47), 30.0, delay=-DAY),
        update(6, slot(48), 40.0),
    ]
    first, *_, last = answer("point_in_time_features", reading_updates=rows)
    assert first == (1, MONDAY, 12, *[None] * 5)
    assert last == (1, slot(48), 40, slot(46), 20, 11, None, 12)


def test_file_audit_classifies_ragged_lines(answer):
    lines = [" |", "Date|Consommation", "x", "x|1", "x|NA||", "x|ND||y", ""]
    actual = answer(
        "export_file_audit",
        export_lines=make_export_lines({A: lines, f"{A}.bak": [""]}),
    )
    assert actual == [
        (A, True, 2, 2, 4, 1, 1, 1, 2),
        (f"{A}.bak", False, 0, 1, 0, 0, 0, 0, 0),
    ]


def test_header_drift_and_type_inference(answer):
    lines = make_export_lines({A: ["x|y", " 14|ND", "1e2|1d"], B: ["z|x", "NA|12,5"]})
    assert answer("header_drift", export_lines=lines) == [
        ("x", 2, A, B, 1, 2, 0, 0),
        ("y", 1, A, A, 2, 2, 1, 1),
        ("z", 1, B, B, 1, 1, 1, 2),
    ]
    assert answer("infer_file_types", export_lines=lines) == [
        (A, "x", 2, 2, "float64", "object"),
        (A, "y", 2, 0, "str", "str"),
        (B, "x", 1, 0, "str", "object"),
        (B, "z", 0, 0, "float64", "float64"),
    ]


def test_description_lookup_prefers_exact_match_over_loose_match(answer):
    descriptions = {
        "Gaz": None,
        "GAZ": "upper",
        "L'EAU": "first",
        "l'eau": "second",
        "Ete": "no accent",
    }
    dictionary_rows = [
        {"header_text": header, "description": text}
        for header, text in descriptions.items()
    ]
    lines = make_export_lines({A: ["Gaz| l?eau|Été"]})
    assert answer(
        "match_descriptions", export_lines=lines, column_dictionary=dictionary_rows
    ) == [
        (" l?eau", "loose", "L'EAU", "first"),
        ("Gaz", "exact", "Gaz", ""),
        ("Été", "none", None, ""),
    ]
