"""Small test tables covering the edge cases their schemas allow.

All data is synthetic, including the corrupted values and file names. Values are multiples of 0.25,
so floating-point sums are exact in any order and ties compare exactly equal.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import (
    HALF_HOUR,
    make_export_lines,
    make_reading,
    update,
    write_tables,
)
from wattloom.columns import FORECASTS, HEADERS, NUMERIC_COLUMNS, SOURCES, TEXT_MEASURES

AREAS = ("North", "North", "North", "north", "Côte d'Or / Est", "", None)
STATUSES = (
    "temps réel",
    "temps réel",
    "temps réel",
    "consolidé",
    "définitif",
    "Définitif",
    None,
)
INVALID_DATES = (
    "2019-02-30",
    "31/04/2016",
    "1899-12-31",
    "2020-1-05",
    "2020-01-05 ",
    "ND",
    "",
    None,
)
INVALID_TIMES = (
    "24:00",
    "7:30",
    "12:60",
    "12:30:00",
    "12:30\n",
    "ab:30",
    "12:15",
    "12:07",
    "",
    None,
)
EDGE_CASE_TEXTS = (
    "ND",
    "ND",
    "ND",
    "nd",
    "ND ",
    "0",
    "0.0",
    "-0",
    " 14",
    "14 ",
    "\t14",
    "1e2",
    "1e999",
    "+6",
    ".5",
    "5.",
    "1d",
    "0x1F",
    "12,5",
    "Infinity",
    "\xa07",
    "-",
    "",
    "é" * 3000,
    None,
)
# Each entry is (site id, range start, number of half-hour slots). The ranges cross year boundaries,
# both DST transitions, the Unix epoch, and ten-week block boundaries.
SLOT_RANGES = (
    (1, datetime(2018, 12, 29), 520),
    (1, datetime(2020, 3, 27), 160),
    (1, datetime(2021, 9, 10), 420),
    (1, datetime(2021, 12, 25), 520),
    (2, datetime(1969, 12, 30), 150),
    (2, datetime(2021, 10, 30), 130),
    (3, datetime(1900, 1, 1), 60),
    (-4, datetime(2023, 3, 25), 150),
    (2**40, datetime(2022, 6, 1, 12), 1),
)


def _random_measure(rng: random.Random, low: int, high: int) -> float | None:
    if rng.random() < 0.06:
        return rng.choice((None, math.nan, 0.0, -0.0, -3.25))
    return rng.randrange(4 * low, 4 * high) / 4


def _generate_reading(rng: random.Random, site_id: int, slot: datetime) -> dict:
    load = 500 * (site_id % 5) + 10 * slot.hour + rng.randrange(160) / 4
    fields = {name: _random_measure(rng, 0, 90) for name in NUMERIC_COLUMNS[1:]}
    fields |= {
        name: _random_measure(rng, int(load) - 20, int(load) + 20) for name in FORECASTS
    }
    fields |= {"coal_mw": 0.25, "bio_mw": None if site_id == 3 else 7.0}
    fields |= {"area": rng.choice(AREAS), "status": rng.choice(STATUSES)}
    for name in TEXT_MEASURES[:-1]:
        valid_value = str(rng.randrange(-40, 40))
        fields[name] = (
            rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else valid_value
        )
    if slot.hour == 3:
        fields["co2_rate"] = None
    if rng.random() < 0.1:
        fields["obs_date"] = f"{slot:%d/%m/%Y}"
    # Simulate stuck meters around midnight each Sunday night, where block boundaries also fall.
    is_stuck = (slot + 3 * HALF_HOUR).weekday() == 0 and (slot + 3 * HALF_HOUR).hour < 3
    return make_reading(slot, 777.0 if is_stuck else load, site_id, **fields)


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for site_id, start, num_slots in SLOT_RANGES:
        for index in range(num_slots):
            if 20 <= index < 32 or 40 <= index < 53 or index in (5, 58):
                continue
            rows.append(_generate_reading(rng, site_id, start + index * HALF_HOUR))
    overrides = [{"obs_date": text} for text in INVALID_DATES] + [
        {"obs_time": text} for text in INVALID_TIMES
    ]
    overrides += [{"load_mw": load} for load in (None, math.nan, 0.0, -5.0, 9000.0)] + [
        {}
    ]
    rows += [rng.choice(rows) | override for override in overrides * 3]
    rows += [rows[100] | {"load_mw": 600.0 + i % 7} for i in range(len(rows) // 2)]
    return rows


def _generate_updates(rng: random.Random) -> list[dict]:
    delays = [
        timedelta(minutes=minutes) for minutes in (-10, 5, 5, 5, 120, 121, 90_000)
    ]
    delays += [
        timedelta(hours=720, minutes=5, microseconds=offset) for offset in (-1, 0, 1)
    ]
    rows = []
    for update_id in rng.sample(range(10_000), 1200):
        site_id, start, num_slots = rng.choice(SLOT_RANGES)
        slot = start + rng.randrange(-4, min(num_slots, 110)) * HALF_HOUR
        if rng.random() < 0.03:
            slot += timedelta(minutes=7, microseconds=1)
        fields = {name: _random_measure(rng, 0, 900) for name in FORECASTS + SOURCES}
        load = _random_measure(rng, 100, 900)
        status = rng.choice(STATUSES)
        row = update(update_id, slot, load, status, rng.choice(delays), **fields)
        row |= {"site_id": site_id, "area": rng.choice(AREAS)}
        rows.append(row | {"slot": None} if rng.random() < 0.02 else row)
    dst_gap_start = datetime(2020, 3, 29, 2)
    rows += [
        update(10_000 + step, dst_gap_start + step * HALF_HOUR, 50.0)
        for step in range(4)
    ]
    rows += [update(10_004, dst_gap_start, 51.0, "consolidé", timedelta(hours=3))]
    return rows + rng.sample(rows, 150) + [rows[0]] * 300


def _generate_sites(rng: random.Random) -> list[dict]:
    coords = [(48 + rng.gauss(0, 0.002), 2 + rng.gauss(0, 0.002)) for _ in range(150)]
    coords += [(-0.02 + 0.0025 * step, -0.2) for step in range(30)]
    coords += [
        (10.0, 179.9995),
        (10.0, -179.9995),
        (90.0, 0.0),
        (90.0, 120.0),
        (89.999, -60.0),
    ]
    coords += [(0.0, 0.0), (-0.0, 0.0), *[(44.5, 5.25)] * 90]
    coords += [(None, 2.0), (math.nan, 2.0), (999.0, 999.0), (45.0, 180.5)]
    rng.shuffle(coords)
    return [
        {
            "site_id": index - 4,
            "site_name": f"No. {index}",
            "latitude": lat,
            "longitude": lon,
        }
        for index, (lat, lon) in enumerate(coords)
    ]


def _generate_export(
    rng: random.Random, headers: list[str], year: int, num_rows: int
) -> list[str]:
    def generate_field(header: str) -> str:
        if header == "Date":
            day = date(year, rng.choice((1, 3, 12)), 9)
            return rng.choice((*[f"{day}"] * 8, f"{day:%d/%m/%Y}", "à venir", ""))
        if header in ("Fioul", "Eolien"):
            return rng.choice(
                ("7", "7.0", " 7", "-9000000", "0", "-0", "NA", "", "2.25")
            )
        if header in ("Solaire", "Vide"):
            return rng.choice(("", "#N/A N/A", "null"))
        edge_case = rng.choice(
            [text for text in EDGE_CASE_TEXTS if text and "\t" not in text] + ['"a', ""]
        )
        return edge_case if rng.random() < 0.2 else str(rng.randrange(3_000_000))

    lines = ["", " |", "|".join(headers)]
    for _ in range(num_rows):
        fields = [generate_field(header) for header in headers][
            : rng.choice((3, 6, 99, 99, 99, 99))
        ]
        lines.append(
            "|".join(fields) + rng.choice(("", "", "", "|", "||", "|lost", "| "))
        )
    return [*lines, "||", lines[-1], lines[2], "fin de l'export"]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    headers = list(HEADERS.values())
    extra_headers = [
        "Remarque",
        "remarque",
        "Taux de CO2",
        "a.b `c`",
        "load_mw",
        "File_Name",
        "Vide",
    ]
    files = {
        "grid_final_2018_a.xls": _generate_export(rng, headers[:36], 2018, 60),
        "grid_final_2019_é +%20=:[1].xls": _generate_export(
            rng, headers[::-1] + extra_headers, 2019, 200
        ),
        "grid_final_2019_B.xls": _generate_export(
            rng, ["Consommation", "Date", "remarque"], 2019, 30
        ),
        "grid_final_2020_no_load.xls": _generate_export(rng, ["Date", "Gaz"], 2020, 10),
        "grid_final_2021_header_only.xls": ["Date|Seul"],
        "grid_final_2022_blank.xls": ["", " "],
        "grid_final_2018_a.xls.bak": _generate_export(rng, headers, 2017, 5),
        "Grid_final_2018_c.xls": _generate_export(rng, headers, 2017, 5),
        "grid_live_2024_a.xls": _generate_export(
            rng, headers[2:20] + ["Neuf"], 2024, 30
        ),
        "grid_live_2024_b.xls": [
            "Fioul|Consommation|Solaire",
            "8|1|5",
            "-1e7|1|x",
            "ND|1",
            "9|",
        ],
        "grid_live_2024_blank.xls": [""],
        "_notes": ["rien à signaler"],
    }
    return make_export_lines(files, step=1000)


def _generate_series_lines(rng: random.Random) -> list[dict]:
    def generate_file_lines(start: datetime) -> list[str]:
        lines = ["Heures|Date|Gaz|Consommation"]
        for slot in (start + rng.randrange(130) * HALF_HOUR for _ in range(150)):
            time = rng.choice((*[f"{slot:%H:%M}"] * 12, "12:15", "7:30", ""))
            day = rng.choice(
                (*[f"{slot:%Y-%m-%d}"] * 8, f"{slot:%d/%m/%Y}", "2019-02-30")
            )
            gas, load = (rng.choice((*range(20), "ND", "NA", " 7.0")) for _ in range(2))
            lines.append(f"{time}|{day}|{gas}|{load}")
        return lines

    file_names = [f"grid_final_2019_{tag}.xls" for tag in "aBcdef"] + [
        "grid_live_2019_a.xls"
    ]
    return make_export_lines(
        {
            name: generate_file_lines(datetime(2019, 12, 29 + i % 3))
            for i, name in enumerate(file_names)
        }
    )


def _build_file_sites() -> list[dict]:
    site_ids = {"a": 1, "B": 1, "c": 1, "d": 2**40, "e": None, "never_came": 2}
    return [
        {"file_name": f"grid_final_2019_{tag}.xls", "site_id": site_id}
        for tag, site_id in site_ids.items()
    ]


def _build_mixed_type_table() -> pa.Table:
    return pa.table(
        {
            "id": [2**53, 2**53 + 1, 2**53 + 1, 5, None],
            "price.net": [0.0, -0.0, math.nan, math.inf, 2.5],
            "amount": pa.array([Decimal("1.50")] * 4 + [None], pa.decimal128(9, 2)),
            "flag `x`": ["a", "A", "", "a ", None],
            "shipped": [datetime(2024, 3, 31, hour, 30) for hour in (2, 3, 3, 4, 5)],
            "nothing": pa.array([None] * 5, pa.int32()),
        }
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    column_descriptions = {
        "Gaz": "Gas: « output » ☀",
        "Date": None,
        "TAUX DE CO2": "first loose match",
        "taux de co2": "second loose match",
        "Stockage batterie": "lacks the space",
        "Hydraulique - Fil de l'eau + éclusée": "has the apostrophe",
        "Nucleaire": "lacks the accent",
    }
    write_tables(
        output_dir,
        grid_readings=_generate_readings(rng),
        reading_updates=_generate_updates(rng),
        grid_sites=_generate_sites(rng),
        export_lines=_generate_export_lines(rng),
        series_lines=_generate_series_lines(rng),
        file_sites=_build_file_sites(),
        column_dictionary=[
            {"header_text": header, "description": text}
            for header, text in column_descriptions.items()
        ],
    )
    pq.write_table(_build_mixed_type_table(), output_dir / "lineitem.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write tables that are empty except for a single header-only export file."""
    header = "|".join(HEADERS.values())
    write_tables(
        output_dir, export_lines=make_export_lines({"grid_final_2020_a.xls": [header]})
    )
    pq.write_table(
        _build_mixed_type_table().slice(0, 0), output_dir / "lineitem.parquet"
    )
    return str(output_dir)
