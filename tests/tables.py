"""Builders for small on-disk test tables. All rows are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.maturity import LIVE
from wattloom.operators.joins import BROADCAST_BYTES_SETTING
from wattloom.operators.windows import MAX_WINDOW_ROWS_SETTING
from wattloom.sources.tables import SCHEMAS, create_small_dataframe

HALF_HOUR = timedelta(minutes=30)

# Low thresholds force small tables onto the large-data code paths: salted joins and split windows.
LARGE_DATA_SETTINGS = {BROADCAST_BYTES_SETTING: "0", MAX_WINDOW_ROWS_SETTING: "3"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using the named table's schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Create a data directory. Omitted tables are empty; readings get IDs in input order."""
    readings = tables.get("grid_readings", [])
    tables["grid_readings"] = [
        {"reading_id": 3 * i, **row} for i, row in enumerate(readings)
    ]
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, reversed(tables.get(name, [])))
    return str(data_dir)


def make_reading(
    slot: datetime, load: float | None, site: int = 1, **cells: object
) -> dict:
    return {
        "site_id": site,
        "area": "North",
        "status": "définitif",
        "obs_date": f"{slot:%Y-%m-%d}",
        "obs_time": f"{slot:%H:%M}",
        "load_mw": load,
        **cells,
    }


def make_series(
    start: datetime, loads: Iterable[float | None], **cells: object
) -> list[dict]:
    """Build half-hourly readings beginning at ``start``."""
    return [
        make_reading(start + i * HALF_HOUR, load, **cells)
        for i, load in enumerate(loads)
    ]


def make_points_df(
    spark: SparkSession, sites: Mapping[int, tuple[Sequence, Sequence]]
) -> DataFrame:
    """Build a DataFrame of time series points from a mapping of site ID to (slot numbers, loads)."""
    rows = [
        (site_id, *point)
        for site_id, series in sites.items()
        for point in zip(*series, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "site_id bigint, slot_no int, load_mw double"
    ).repartition(3)


def update(
    update_id: int,
    slot: datetime,
    load: float | None,
    status: str | None = LIVE,
    delay: timedelta = timedelta(minutes=5),
    **cells: object,
) -> dict:
    return {
        "update_id": update_id,
        "site_id": 1,
        "area": "North",
        "slot": slot,
        "received_at": slot + delay,
        "status": status,
        "load_mw": load,
        **cells,
    }


def make_export_lines(files: Mapping[str, Sequence[str]], step: int = 1) -> list[dict]:
    """Build one archive row per line of each file, replacing ``|`` with a tab."""
    return [
        {
            "file_name": name,
            "line_no": line_no * step,
            "line_text": line.replace("|", "\t"),
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_exports(
    export_dir: Path, files: Mapping[str, Sequence[str]], ending: str = "\n"
) -> str:
    """Write export files to disk, replacing ``|`` with a tab, and return their glob pattern."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (export_dir / name).write_bytes(
            ending.join(lines).replace("|", "\t").encode("latin-1")
        )
    return f"{export_dir}/*.xls"
