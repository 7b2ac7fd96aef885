"""Reader for export files whose schemas differ from file to file.

Spark's CSV source applies one header to all files by position, and one scan per schema would make
the plan grow with the data. Files are therefore scanned as text and split according to their size.
The first scan collects metadata for each split: its file's headers and its range of data rows.
Later scans join that small table and extract the requested cells. The raw text is never copied,
and rows are numbered only on request.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    decode,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    replace,
    row_number,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattloom.columns import DATA_COLUMNS, HEADERS
from wattloom.functions.cells import marker_to_null, text_array, to_number
from wattloom.functions.lines import (
    ExportFormat,
    cell_at,
    cell_index,
    is_blank,
    split_cells,
    to_tab_separated,
)
from wattloom.operators.joins import lookup
from wattloom.operators.reshape import with_computed_once
from wattloom.operators.windows import with_global_windows, sum_before
from wattloom.session import limit_listing_parallelism, temporary_settings
from wattloom.sources.workspace import checkpointed

# Parsing text costs far more than opening a file. With Spark's default open cost, small files
# would be spread across tasks while the large ones would be packed into the first.
SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ("path", "split_start")
_RESERVED_NAMES = ("row_index", "file_name", *DATA_COLUMNS)


class Exports:
    """A set of export files, built from the output of :func:`scan_lines`.

    Lines are identified by their offset in a split, so every scan must produce the same splits,
    even if the cluster is resized. The methods that yield rows are therefore context managers that
    pin the split size. Their DataFrames must be evaluated inside the ``with`` block.
    """

    def __init__(self, lines: DataFrame, form: ExportFormat = ExportFormat()) -> None:
        self.spark, self.form = lines.sparkSession, form
        min_partitions = (
            self.spark.conf.get(_MIN_PARTITIONS_SETTING)
            or self.spark.sparkContext.defaultParallelism
        )
        self._settings = {**SCAN_SETTINGS, _MIN_PARTITIONS_SETTING: str(min_partitions)}
        self._lines = _with_line_ids(lines.where(~is_blank(col("line_text"), form)))
        with temporary_settings(self.spark, self._settings):
            self._splits = checkpointed(_summarise_splits(self._lines, form))

    def file_headers(self) -> DataFrame:
        """Return ``file_name``, ``path`` and the 0-based ``place`` for each file and ``header``."""
        headers = posexplode("headers").alias("place", "header")
        header_rows = self._splits.where("opens_file").select(
            "file_name", "path", headers
        )
        return header_rows.where(col("header") != "")

    def headers(self) -> DataFrame:
        """Return each distinct ``header``. Sort by ``first_seen`` for order of first appearance."""
        first_seen = F.min(struct("file_name", "path", "place")).alias("first_seen")
        return self.file_headers().groupBy("header").agg(first_seen)

    def column_names(self, known: Mapping[str, str] | None = None) -> dict[str, str]:
        """Return the merged schema as an ordered mapping of column name to original header.

        ``known`` holds the columns of a previous load, which keep their names and positions.
        """
        header_rows = sorted(self.headers().collect(), key=lambda row: row.first_seen)
        return assign_column_names((row.header for row in header_rows), known or {})

    def require(self, headers: Sequence[str]) -> None:
        """Raise ``ValueError`` if any of the headers is missing from every file."""
        matches = (
            self.file_headers().where(col("header").isin(*headers)).select("header")
        )
        found_headers = {row.header for row in matches.distinct().collect()}
        if missing_headers := [
            header for header in headers if header not in found_headers
        ]:
            raise ValueError(f"No export file has the columns {missing_headers}.")

    @contextmanager
    def rows(
        self, headers: Sequence[str] = (), numbered: bool = False
    ) -> Iterator[DataFrame]:
        """Yield the data rows. Use :func:`cell` to extract the values for the given ``headers``.

        Each row has its ``file_name``, its raw cells in ``written``, the matching ``header_keys``
        and an ``is_kept`` flag that is true when the required cell is present. If ``numbered``, it
        also has a 0-based ``row_index``, ordered by file name and line.
        """
        splits = self._splits
        row_offset = col("line_id") - col("first_row_id")
        if numbered:
            rows_before = sum_before(col("row_count"))
            splits = with_global_windows(
                splits, ["file_name", *_SPLIT_KEYS], rows_before=rows_before
            )
        headers_col = col("headers")
        split_layouts = splits.withColumns(
            {
                "indexes": transform(
                    text_array(headers), lambda name: cell_index(headers_col, name)
                ),
                "required": cell_index(headers_col, self.form.required),
                "header_keys": transform(headers_col, header_key),
            }
        ).drop("headers")
        in_bounds = row_offset.between(
            -col("opens_file").cast("int"), col("row_count") - 1
        )
        scan_error = raise_error(
            "The export files or their splits changed between two scans."
        )
        rows = (
            lookup(self._lines, split_layouts, _SPLIT_KEYS, "left", skewed=False)
            .where(when(in_bounds, row_offset >= 0).otherwise(scan_error))
            .transform(
                with_computed_once, "written", split_cells(col("line_text"), self.form)
            )
            .withColumn("is_kept", cell_at(col("written"), col("required")).isNotNull())
        )
        index_cols = (
            [(col("rows_before") + row_offset).alias("row_index")] if numbered else []
        )
        with temporary_settings(self.spark, self._settings):
            yield rows.select(
                *index_cols, "file_name", "written", "indexes", "header_keys", "is_kept"
            )

    @contextmanager
    def cells(self, numbered: bool = False) -> Iterator[DataFrame]:
        """Yield one row per non-missing cell: ``value`` and ``position`` (a :func:`header_key`)."""
        with self.rows(numbered=numbered) as rows:
            cells_with_headers = F.slice("written", 1, size("header_keys"))
            yield (
                rows.select("*", posexplode(cells_with_headers).alias("place", "value"))
                .where(marker_to_null(col("value")).isNotNull())
                .withColumn("position", get("header_keys", col("place")))
                .drop("written", "indexes", "header_keys", "place")
            )

    @contextmanager
    def table(
        self,
        columns: Mapping[str, str],
        numeric_cols: Collection[str] = (),
        numbered: bool = True,
    ) -> Iterator[DataFrame]:
        """Yield ``columns`` for rows with the required cell, parsing ``numeric_cols`` as doubles.

        Each column stores its original header as metadata, which Parquet preserves.
        """
        names = sorted(columns, key=lambda name: name not in numeric_cols)
        positions = {name: position for position, name in enumerate(names)}

        def build_column(name: str) -> Column:
            value = get("numbers" if name in numeric_cols else "texts", positions[name])
            return value.alias(name, metadata={"header": columns[name]})

        with self.rows([columns[name] for name in names], numbered) as rows:
            # Higher-order array functions generate far less code than one expression per column.
            numbers = transform(F.slice("texts", 1, len(numeric_cols)), to_number)
            valid_rows = rows.where("is_kept").withColumn("texts", all_cells())
            valid_rows = valid_rows.withColumn("numbers", numbers)
            yield valid_rows.select(
                *["row_index"] * numbered, "file_name", *map(build_column, columns)
            )


def cell(position: int) -> Column:
    """Return the cell for the header requested at 0-based ``position`` in :meth:`Exports.rows`."""
    return cell_at(col("written"), get("indexes", position))


def all_cells() -> Column:
    """Return an array of the cells for all headers requested in :meth:`Exports.rows`."""
    return transform("indexes", lambda index: cell_at(col("written"), index))


def header_key(header: Column) -> Column:
    """Hash a header to an integer key, which is cheaper to group by than a string."""
    return xxhash64(header)


def scan_lines(text_df: DataFrame, encoding: str = ExportFormat.encoding) -> DataFrame:
    """Decode a batch or streaming ``text`` scan, adding each line's file path and split offset."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        decode(col("value").cast("binary"), encoding).alias("line_text"),
    )


def read_exports(
    spark: SparkSession, pattern: str, form: ExportFormat = ExportFormat()
) -> Exports:
    """Read the export files matching a path glob. Raise ``FileNotFoundError`` if none match."""
    return Exports(scan_lines(_load_files(spark, pattern, "text"), form.encoding), form)


def read_lines(
    spark: SparkSession, pattern: str, form: ExportFormat = ExportFormat()
) -> DataFrame:
    """Read matching files into the archive schema: ``file_name``, ``line_no`` and ``line_text``.

    The archive identifies files by name only, so names must be unique. Lines are always normalised
    with :func:`to_tab_separated`, regardless of the source format ``form``.
    """
    with temporary_settings(spark, SCAN_SETTINGS):
        lines = checkpointed(
            _with_line_ids(
                scan_lines(_load_files(spark, pattern, "text"), form.encoding)
            )
        )
    splits = checkpointed(
        lines.groupBy(*_SPLIT_KEYS).agg(
            _export_name(col("path")).alias("file_name"),
            F.max("line_id").alias("last_id"),
            count("*").alias("line_count"),
        )
    )
    path_counts = splits.groupBy("file_name").agg(count_distinct("path").alias("paths"))
    if duplicate := path_counts.where(col("paths") > 1).first():
        raise ValueError(f"{duplicate.paths} files are named {duplicate.file_name}.")

    last_line_no = F.sum("line_count").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    line_no = col("last_no") - col("last_id") + col("line_id")
    joined = lookup(
        lines, splits.withColumn("last_no", last_line_no), _SPLIT_KEYS, skewed=False
    )
    line_text = to_tab_separated(col("line_text"), form)
    return joined.select(
        "file_name", line_no.alias("line_no"), line_text.alias("line_text")
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the path, modification time and size of matching files. Raise if none match."""
    return _load_files(spark, pattern, "binaryFile").drop("content")


def list_file_names(spark: SparkSession, pattern: str) -> DataFrame:
    """List each distinct ``file_name`` matching a glob, including files with only blank lines."""
    file_name = _export_name(col("_metadata.file_path")).alias("file_name")
    return _load_files(spark, pattern, "binaryFile").select(file_name).distinct()


def _load_files(spark: SparkSession, pattern: str, file_format: str) -> DataFrame:
    # Otherwise Spark looks for streaming sink metadata and warns that the glob is not a directory.
    read_settings = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    try:
        with temporary_settings(spark, read_settings), limit_listing_parallelism(spark):
            return spark.read.load(pattern, file_format, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"No export file matches {pattern}.") from error


def assign_column_names(
    headers: Iterable[str], known: Mapping[str, str]
) -> dict[str, str]:
    """Assign each new header its canonical column name, falling back to the header itself.

    Spark and Parquet treat column names as case-insensitive, so a header that differs from another
    name only by case gets a numeric suffix.
    """
    canonical_names = {header: name for name, header in HEADERS.items()}
    columns = dict(known)
    known_headers = set(known.values())
    used_names = {name.lower() for name in (*_RESERVED_NAMES, *columns)}
    for header in headers:
        if header in known_headers:
            continue
        name, suffix = canonical_names.get(header, header), 1
        while header not in canonical_names and name.lower() in used_names:
            suffix += 1
            name = f"{header} ({suffix})"
        columns[name] = header
        used_names.add(name.lower())
    return columns


def get_stored_headers(schema: StructType) -> dict[str, str]:
    """Map the column names of a saved :meth:`Exports.table` to their original headers."""
    return {
        field.name: field.metadata["header"]
        for field in schema
        if "header" in field.metadata
    }


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` that is consecutive within a split and depends on the scan partitioning."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def _export_name(path: Column) -> Column:
    """Return the original file name: the ``export`` partition if restored, else the basename."""
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    restored_name = regexp_extract(
        decoded_path, r"/volume=[0-9]+/export=([^/]+)/[^/]+\z", 1
    )
    # A restored name was escaped twice: once by this library and once by Spark's writer.
    return when(restored_name != "", url_decode(url_decode(restored_name))).otherwise(
        substring_index(decoded_path, "/", -1)
    )


def _summarise_splits(lines: DataFrame, form: ExportFormat) -> DataFrame:
    """Return each split's file headers, first data row ID and data row count."""
    file_window = Window.partitionBy("path").orderBy("split_start")
    header_line_count = col("opens_file").cast("int")
    return (
        lines.groupBy("path", col("split_start").alias("split"))
        .agg(
            F.min("line_id").alias("first_id"),
            min_by("line_text", "line_id").alias("first_line"),
            count("*").alias("line_count"),
            # collect_set makes Spark use hash aggregation instead of sorting every line.
            collect_set("split_start")[0].alias("split_start"),
        )
        .withColumn("opens_file", row_number().over(file_window) == 1)
        .select(
            *_SPLIT_KEYS,
            "opens_file",
            _export_name(col("path")).alias("file_name"),
            split_cells(first("first_line").over(file_window), form).alias("headers"),
            (col("first_id") + header_line_count).alias("first_row_id"),
            (col("line_count") - header_line_count).alias("row_count"),
        )
    )
