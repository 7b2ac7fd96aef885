"""Export files parsed once into a scratch table, for jobs that need string and numeric values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    get,
    isnull,
    transform,
    when,
)

from wattloom.functions.cells import to_number
from wattloom.sources.exports import Exports, all_cells
from wattloom.sources.workspace import materialise_to_scratch


class ParsedExports:
    """Materialises every retained row with both the raw and the numeric value of each cell.

    ``columns`` maps each column name to its exact header, across all files. Downstream steps never
    re-read the files, split lines or parse numbers. For filtered-out rows, cell values are dropped
    and only the positions of non-numeric cells are stored.
    """

    def __init__(self, exports: Exports) -> None:
        self.columns = exports.column_names()
        self._places = {name: position for position, name in enumerate(self.columns)}
        with exports.rows(list(self.columns.values()), numbered=True) as df:
            cells_df = df.select(
                "row_index", "file_name", "is_kept", all_cells().alias("texts")
            )
            parsed_df = cells_df.withColumn("numbers", transform("texts", to_number))
            flagged_df = parsed_df.withColumn(
                "textual", array_compact(transform("texts", _position_if_non_numeric))
            )
            masked_columns = {
                name: when(col("is_kept"), col(name)) for name in ("texts", "numbers")
            }
            self._rows = materialise_to_scratch(flagged_df.withColumns(masked_columns))

    def numeric_columns(self) -> set[str]:
        """Return the columns whose non-null cells are numeric in every data row.

        Each task shuffles at most one row per column, indicating that it found a non-numeric cell.
        """
        position_rows = self._rows.select(explode("textual")).distinct().collect()
        non_numeric = {position for (position,) in position_rows}
        return {
            name
            for name, position in self._places.items()
            if position not in non_numeric
        }

    def table(self, columns: Mapping[str, str], numeric: Collection[str]) -> DataFrame:
        """Return the retained rows as in :meth:`Exports.table`. Unknown columns are null."""

        def get_column(name: str) -> Column:
            value = get(
                "numbers" if name in numeric else "texts", self._places.get(name, -1)
            )
            return value.alias(name, metadata={"header": columns[name]})

        return self._rows.where("is_kept").select(
            "row_index", "file_name", *map(get_column, columns)
        )


def _position_if_non_numeric(text: Column, place: Column) -> Column:
    return when(text.isNotNull() & isnull(get("numbers", place)), place)
