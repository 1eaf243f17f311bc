"""Load delivered CSV files as a table of numbered lines and parse them into typed records.

Column order varies by file, so Spark's CSV reader, which applies a single schema by position,
cannot be used. Instead, each line is joined to the column positions from its file's header. A single
query plan can then load any number of files, and very large files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.functions.csv_fields import split_fields
from matchcast.operators.ordering import with_row_numbers
from matchcast.operators.skew import join_summary
from matchcast.runtime import materialize, repartition_to_cores
from matchcast.sources import files
from matchcast.sources.layouts import (
    COLUMNS,
    DETAILED_HEADERS,
    EXPECTED_FILES,
    KEY_HEADERS,
    LAYOUTS,
    REQUIRED_FILES,
    Layout,
    normalize_file_name,
)
from matchcast.sources.schemas import SCHEMAS

FILE_KEY = ["drop_id", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]

# All files in a directory are treated as a single delivery.
FOLDER_DROP_ID = 1

# Config key for the comma-separated tags that publishers insert after a file name's first letter.
PUBLISHER_TAGS_SETTING = "spark.matchcast.publisherTags"

_PARSE_INT_SQL = r"if(text RLIKE r'\A[0-9]{1,9}\z', int(text), NULL)"
_REJECT_REASON_SQL = """CASE
    WHEN header_text IS NULL THEN 'no_header'
    WHEN line_text = '' THEN 'empty'
    WHEN line_text = header_text THEN 'repeated_header'
    WHEN size(fields) != width THEN 'field_count'
    WHEN exists(keys_at, at -> get(numbers, at) IS NULL) THEN 'bad_key'
END"""


def find_files(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Map normalized file names to paths in ``input_dir``, or in its ``raw`` subdirectory if there is one.

    Names are used as is unless they contain a tag from ``PUBLISHER_TAGS_SETTING``. Untagged files take precedence.
    """
    if not files.is_dir(spark, input_dir):
        raise FileNotFoundError(f"There is no folder {input_dir}")
    source_dir = (
        f"{input_dir}/raw" if files.is_dir(spark, f"{input_dir}/raw") else input_dir
    )
    tags = [
        tag.strip() for tag in spark.conf.get(PUBLISHER_TAGS_SETTING, "").split(",")
    ]
    paths: dict[str, str] = {}
    for name in sorted(files.file_names(spark, source_dir), key=len):
        normalized_name = normalize_file_name(name, tags)
        paths[name if normalized_name in paths else normalized_name] = (
            f"{source_dir}/{name}"
        )
    return paths


def read_lines(
    spark: SparkSession, paths: dict[str, str], drop_id: int = FOLDER_DROP_ID
) -> DataFrame:
    """Read the expected files from :func:`find_files` as numbered lines with the ``raw_lines`` schema.

    Files that cannot be opened are skipped. Later read errors fail the task, so no file is silently truncated.
    """
    paths = {
        name: path
        for name, path in paths.items()
        if name in EXPECTED_FILES and files.is_readable(spark, path)
    }
    if not paths:
        return spark.createDataFrame([], SCHEMAS["raw_lines"])
    file_name_map = {path.rsplit("/", 1)[-1]: name for name, path in paths.items()}
    lines_df = (
        spark.read.text(list(paths.values()))
        .selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
        .replace(file_name_map, subset=["file_name"])
    )
    numbered_df = with_row_numbers(
        lines_df, ["file_name"], ["position"], "line_no", slice_by="block"
    )
    columns = [
        f"{int(drop_id)}L AS drop_id",
        "file_name",
        "int(line_no) AS line_no",
        "line_text",
    ]
    return materialize(numbered_df.selectExpr(*columns))


def parse_lines(lines_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Parse the files of the given families into one row per line after the header.

    The result has ``family``, ``gender`` and the typed columns of all these families. Missing columns,
    empty fields and non-numeric values in numeric columns become null. Rejected lines also retain
    their ``line_text`` and have a ``reason`` naming the first validation check that failed.
    """
    layouts = [LAYOUTS[family] for family in families]
    headers = list(
        dict.fromkeys(header for layout in layouts for header in layout.headers)
    )
    selected_df = lines_df.filter(
        F.col("file_name").isin(
            [name for layout in layouts for name in layout.file_names]
        )
    )
    positions_df = _column_positions(
        selected_df.filter("line_no = 1"), layouts, headers
    )
    # The generator blocks predicate pushdown, so each line is split once rather than once per filter condition.
    fields_df = (
        join_summary(
            repartition_to_cores(selected_df.filter("line_no > 1")),
            positions_df,
            FILE_KEY,
            "left",
        )
        .withColumn("texts", split_fields("line_text"))
        .selectExpr(
            "*",
            f"inline(array(struct(texts AS fields, transform(texts, text -> {_PARSE_INT_SQL}) AS numbers)))",
        )
    )
    return fields_df.selectExpr(
        *LINE_KEY,
        "family",
        "if(gender_at >= 0, nullif(get(fields, gender_at), ''), file_gender) AS gender",
        *[
            _cast_field_sql(header, f"get(columns_at, {index})")
            for index, header in enumerate(headers)
        ],
        f"{_REJECT_REASON_SQL} AS reason",
        f"if({_REJECT_REASON_SQL} IS NULL, NULL, line_text) AS line_text",
    )


def _column_positions(
    header_lines_df: DataFrame, layouts: Sequence[Layout], headers: Sequence[str]
) -> DataFrame:
    """Return each file's zero-based positions of the gender column, key columns and ``headers`` (-1 if absent)."""

    def build_positions_sql(headers_sql: str) -> str:
        return f"transform({headers_sql}, name -> int(array_position(names, name)) - 1)"

    family_entries = ", ".join(
        f"'{name}', '{layout.family}'"
        for layout in layouts
        for name in layout.file_names
    )
    key_entries = ", ".join(
        f"'{layout.family}', {_string_array_sql(layout.key_headers)}"
        for layout in layouts
    )
    # Normalize the case of game statistic headers, which varies by source (e.g. WAst and WAST).
    header_entries = ", ".join(
        f"'{header.lower()}', '{header}'"
        for header in DETAILED_HEADERS
        if header not in KEY_HEADERS
    )
    return (
        header_lines_df.withColumn("fields", split_fields("line_text"))
        .selectExpr("*", f"map({family_entries})[file_name] AS family")
        .selectExpr(
            "*",
            f"transform(fields, field -> coalesce(map({header_entries})[lower(field)], field)) AS names",
        )
        .selectExpr(
            *FILE_KEY,
            "family",
            "regexp_substr(file_name, '^[MW]') AS file_gender",
            "line_text AS header_text",
            "size(names) AS width",
            "int(array_position(names, 'Gender')) - 1 AS gender_at",
            f"{build_positions_sql(f'map({key_entries})[family]')} AS keys_at",
            f"{build_positions_sql(_string_array_sql(headers))} AS columns_at",
        )
    )


def _string_array_sql(names: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(repr, names))}) AS array<string>)"


def _cast_field_sql(header: str, position_sql: str) -> str:
    name, data_type = COLUMNS[header]
    if data_type in ("int", "bigint"):
        return f"{data_type}(get(numbers, {position_sql})) AS {name}"
    return f"try_cast(nullif(get(fields, {position_sql}), '') AS {data_type}) AS {name}"


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from :func:`parse_lines`."""
    return parsed_df.filter("reason IS NULL").drop("line_text", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`parse_lines`, with their raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "line_text", "reason"
    )


def select_family_records(parsed_df: DataFrame, family: str) -> DataFrame:
    """Select one family's valid records for both genders, with that family's columns."""
    return (
        get_valid_records(parsed_df)
        .filter(F.col("family") == family)
        .select(*LINE_KEY, "gender", *LAYOUTS[family].columns)
    )


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last record by file name and then line number."""
    latest_record = F.max_by(F.struct(*df.columns), F.struct("file_name", "line_no"))
    return df.groupBy(*keys).agg(latest_record.alias("last")).select("last.*")


def load_catalog(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Return a lazy, typed DataFrame for each family that has a file in ``lines_df``."""
    expected_lines_df = lines_df.filter(F.col("file_name").isin(EXPECTED_FILES))
    present_files = {
        row.file_name
        for row in expected_lines_df.select("file_name").distinct().collect()
    }
    return {
        family: select_family_records(parse_lines(lines_df, [family]), family)
        for family, layout in LAYOUTS.items()
        if present_files.intersection(layout.file_names)
    }


def build_inventory(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its line count, non-empty data row count and whether it has a header."""
    return lines_df.groupBy(*FILE_KEY).agg(
        *named_exprs(
            lines="count(line_no)",
            row_count="count_if(line_no > 1 AND line_text != '')",
            has_header="count_if(line_no = 1 AND is_valid_utf8(line_text)) > 0",
        )
    )


def build_catalog_report(inventory_df: DataFrame) -> DataFrame:
    """Report each expected file's presence and row count, and whether its delivery has all required files.

    ``inventory_df`` is the output of :func:`build_inventory`.
    """
    expected_files = F.lit(EXPECTED_FILES)
    required_files = F.lit(REQUIRED_FILES)
    # Collect only expected files to bound the size of each delivery's map.
    is_present = F.array_contains(expected_files, F.col("file_name")) & (
        F.col("lines") > 0
    )
    row_counts = F.map_from_entries(
        F.collect_list(F.when(is_present, F.struct("file_name", "row_count")))
    )
    deliveries_df = inventory_df.groupBy("drop_id").agg(row_counts.alias("row_counts"))
    return deliveries_df.select(
        "*",
        F.explode(expected_files).alias("file_name"),
        required_files.alias("needed"),
    ).selectExpr(
        *FILE_KEY,
        "map_contains_key(row_counts, file_name) AS present",
        "try_element_at(row_counts, file_name) AS row_count",
        "array_contains(needed, file_name) AS required",
        "size(array_except(needed, map_keys(row_counts))) = 0 AS drop_ready",
    )


def build_load_report(
    inventory_df: DataFrame, parsed_df: DataFrame, requested_files: Sequence[str]
) -> DataFrame:
    """Report the load status and the loaded and rejected line counts for each file from :func:`build_inventory`.

    The status is ``skipped`` if the file was not requested, ``unreadable`` if it has no header or
    only rejected lines, and ``loaded`` otherwise.
    """
    counts_df = parsed_df.groupBy(*FILE_KEY).agg(
        *named_exprs(
            loaded_lines="count_if(reason IS NULL)", rejected_lines="count(reason)"
        )
    )
    status = (
        F.when(~F.col("file_name").isin(*requested_files), "skipped")
        .when(
            F.expr("NOT has_header OR (loaded_lines = 0 AND rejected_lines > 0)"),
            "unreadable",
        )
        .otherwise("loaded")
    )
    report_df = inventory_df.join(counts_df, FILE_KEY, "left").fillna(0)
    return report_df.select(
        *FILE_KEY, status.alias("status"), "loaded_lines", "rejected_lines"
    )
