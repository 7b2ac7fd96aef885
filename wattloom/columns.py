"""Column names of the readings table, and the column groups used by the jobs."""

# Maps each stored column to its exact header in the export files, in table order. The question
# mark and the leading space are intentional: they match those two headers in the source files.
HEADERS = {
    "area": "Périmètre",
    "status": "Nature",
    "obs_date": "Date",
    "obs_time": "Heures",
    "load_mw": "Consommation",
    "day_ahead_mw": "Prévision J-1",
    "same_day_mw": "Prévision J",
    "oil_mw": "Fioul",
    "coal_mw": "Charbon",
    "gas_mw": "Gaz",
    "nuclear_mw": "Nucléaire",
    "wind_mw": "Eolien",
    "solar_mw": "Solaire",
    "hydro_mw": "Hydraulique",
    "pumping_mw": "Pompage",
    "bio_mw": "Bioénergies",
    "exchange_mw": "Ech. physiques",
    "co2_rate": "Taux de Co2",
    "trade_england": "Ech. comm. Angleterre",
    "trade_spain": "Ech. comm. Espagne",
    "trade_italy": "Ech. comm. Italie",
    "trade_switzerland": "Ech. comm. Suisse",
    "trade_germany_belgium": "Ech. comm. Allemagne-Belgique",
    "oil_turbine": "Fioul - TAC",
    "oil_cogen": "Fioul - Cogén.",
    "oil_other": "Fioul - Autres",
    "gas_turbine": "Gaz - TAC",
    "gas_cogen": "Gaz - Cogén.",
    "gas_combined": "Gaz - CCG",
    "gas_other": "Gaz - Autres",
    "hydro_river": "Hydraulique - Fil de l?eau + éclusée",
    "hydro_lake": "Hydraulique - Lacs",
    "hydro_pumped": "Hydraulique - STEP turbinage",
    "bio_waste": "Bioénergies - Déchets",
    "bio_biomass": "Bioénergies - Biomasse",
    "bio_biogas": "Bioénergies - Biogaz",
    "battery_charge": " Stockage batterie",
    "battery_discharge": "Déstockage batterie",
    "wind_onshore": "Eolien terrestre",
    "wind_offshore": "Eolien offshore",
}

DATA_COLUMNS = tuple(HEADERS)


def _column_range(first: str, last: str) -> tuple[str, ...]:
    return DATA_COLUMNS[DATA_COLUMNS.index(first) : DATA_COLUMNS.index(last) + 1]


LABEL_COLUMNS = _column_range("area", "obs_time")
NUMERIC_COLUMNS = _column_range("load_mw", "co2_rate")
TEXT_MEASURES = _column_range("trade_england", "wind_offshore")
MEASURES = NUMERIC_COLUMNS + TEXT_MEASURES

FORECASTS = _column_range("day_ahead_mw", "same_day_mw")
SOURCES = _column_range("oil_mw", "hydro_mw")
RENEWABLES = _column_range("wind_mw", "hydro_mw")
SUPPLY = _column_range("oil_mw", "exchange_mw")
BORDERS = _column_range("trade_england", "trade_germany_belgium")

# Maps each technology column to its parent energy source, e.g. gas_cogen to gas_mw.
TECHNOLOGIES = {
    name: source
    for name in TEXT_MEASURES
    if (source := f"{name.split('_')[0]}_mw") in SUPPLY
}


def column_name_for_unit(power_column: str, unit: str) -> str:
    """Replace a power column's unit suffix, e.g. ``gas_mw`` with ``twh`` gives ``gas_twh``."""
    return f"{power_column.removesuffix('_mw')}_{unit}"
