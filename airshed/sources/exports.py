"""Read and write CSV exports of daily history, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files in a load. Exports differ in column order, spelling and
selection, so each line is parsed using the column positions of its own file.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.numbers import finite
from airshed.functions.text import trim_whitespace
from airshed.plans.frames import (
    with_columns,
    with_columns_no_pushdown,
    project,
    get_shuffle_partitions,
    aggregate_by,
)
from airshed.schemas import CITY_DAY_SCHEMA

# Accepted header names for each column, in order of preference.
HEADER_ALIASES = {
    "city": ("city", "location"),
    "obs_date": ("date",),
    "aqi": ("aqi",),
    "pm25": ("pm2.5", "pm25"),
    "pm10": ("pm10",),
    "temperature": ("temperature", "temp"),
    "humidity": ("humidity",),
}

# Header for output files, in the same column order as above.
OUTPUT_HEADER = ("City", "Date", "AQI", "PM2.5", "PM10", "Temperature", "Humidity")

# Each header alias, keyed by a valid column identifier.
_SOURCE_HEADERS = {
    f"{column}_{rank}": name
    for column, names in HEADER_ALIASES.items()
    for rank, name in enumerate(names)
}

_CELL_PATTERN = r'\G(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+|[^,]*+),'
_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"


def parse_exports(files: DataFrame) -> DataFrame:
    """Parse whole CSV files (`file_id`, `csv_text`) into one row per record, numbered within each file.

    Lines are repartitioned before parsing, so a very large file does not cause a straggler task.
    """
    split_df = project(
        files, "file_id", lines=r"split(replace(csv_text, '\r\n', '\n'), '\n')"
    )
    split_df = with_columns_no_pushdown(
        split_df,
        layout=_find_header_positions("lines[0]"),
        records="array_remove(slice(lines, 2, size(lines)), '')",
    )
    lines = split_df.selectExpr(
        "file_id", "layout", "posexplode(records) AS (place, line)"
    )
    lines = project(lines, "file_id", "layout", "line", record_no="place + 1L")
    repartitioned_df = lines.repartition(
        get_shuffle_partitions(files), "file_id", "record_no"
    )
    return project(
        _parse_lines(repartitioned_df), "file_id", "record_no", *CITY_DAY_SCHEMA
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` into one row per record. Large files are split across tasks like any text file."""
    position_expr = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
    lines = project(
        spark.read.text(path),
        line="value",
        file="_metadata.file_path",
        place=position_expr,
    )
    headers = aggregate_by(
        lines.where("place.block = 0"),
        ["file"],
        header="min_by(line, place)",
        top="min(place)",
    )
    joined_df = lines.where("line != ''").join(
        with_columns(headers, layout=_find_header_positions("header")), "file"
    )
    records = joined_df.where("place != top OR line != header")
    return project(_parse_lines(records), "file", *CITY_DAY_SCHEMA)


def write_exports(records: DataFrame, path: str) -> None:
    """Append daily records to `path` as CSV files that `read_exports` can read."""
    output_df = (
        project(records, *CITY_DAY_SCHEMA).hint("rebalance").toDF(*OUTPUT_HEADER)
    )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    output_df.write.csv(
        path, mode="append", header=True, escape='"', **whitespace_options
    )


def _split_csv_line(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted cells. Most lines have no quotes and need only a plain split."""
    trimmed = trim_whitespace("cell")
    unquoted = f"""IF({trimmed} LIKE '"%"', replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"'), cell)"""
    quoted_cells = f"transform(regexp_extract_all(concat({line}, ','), r'{_CELL_PATTERN}'), cell -> {unquoted})"
    return f"""IF(contains({line}, '"'), {quoted_cells}, split({line}, ','))"""


def _find_header_positions(header: str) -> str:
    """Build SQL for the zero-based position of each `_SOURCE_HEADERS` alias in a header line, or -1 if absent."""
    names = f"transform({_split_csv_line(header)}, name -> lower({trim_whitespace('name')}))"
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in _SOURCE_HEADERS.values()
    )
    return f"transform(array({names}), names -> array({positions}))[0]"


def _try_cast_cell(cell: str, data_type: str) -> str:
    """Build SQL that casts a trimmed cell to `data_type`, returning null for missing or invalid values."""
    if data_type == "double":
        return f"IF({cell} RLIKE r'{_DECIMAL_PATTERN}', {finite(f'try_cast({cell} AS DOUBLE)')}, NULL)"
    if data_type == "date":
        return f"IF({cell} RLIKE r'{_DATE_PATTERN}', try_cast({cell} AS DATE), NULL)"
    return f"IF(lower({cell}) IN ('', 'na'), NULL, {cell})"


def _parse_lines(lines: DataFrame) -> DataFrame:
    split_df = with_columns(lines, cells=_split_csv_line("line"))
    cells = with_columns(
        split_df,
        **{
            name: trim_whitespace(f"get(cells, layout[{index}])")
            for index, name in enumerate(_SOURCE_HEADERS)
        },
    )

    def coalesce_aliases(column: str) -> str:
        candidates = (
            _try_cast_cell(f"{column}_{rank}", CITY_DAY_SCHEMA[column])
            for rank in range(len(HEADER_ALIASES[column]))
        )
        return f"coalesce({', '.join(candidates)})"

    return with_columns_no_pushdown(
        cells, **{column: coalesce_aliases(column) for column in CITY_DAY_SCHEMA}
    )
