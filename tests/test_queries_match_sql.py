"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.tables import LARGE_DATA_SETTINGS
from wattloom.catalog import all_queries, writes_output
from wattloom.session import temporary_settings

QUERIES = all_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{query_name.upper()}_SQL", None
    )


WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
REPORT_QUERIES = [name for name in WITH_SQL if not writes_output(QUERIES[name])]
QUERIES_WITH_LARGE_DATA_PATH = [
    "area_data_cards",
    "distinct_values",
    "distribution_shift",
    "load_outliers",
    "preview_exports",
    "reconcile_forecasts",
    "revision_history",
    "smoothed_load_trend",
]
CASES = [
    *((name, "awkward_dir", "usual") for name in WITH_SQL),
    *(
        (name, dataset, "usual")
        for dataset in ("sample_dir", "empty_dir")
        for name in REPORT_QUERIES
    ),
    *((name, "awkward_dir", "huge") for name in QUERIES_WITH_LARGE_DATA_PATH),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, data_dir, scale):
        session = spark.newSession()
        with temporary_settings(
            session, LARGE_DATA_SETTINGS if scale == "huge" else {}
        ):
            return QUERIES[name](session, data_dir).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset, scale): pool.submit(
                run_query, name, request.getfixturevalue(dataset), scale
            )
            for name, dataset, scale in (item.callspec.params["case"] for item in items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, request, case):
    name, dataset, _ = case
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(dataset))
    assert_same_rows(results[case].result(), expected)
