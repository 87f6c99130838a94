"""Parse CSV files stored in a binary column, each with its own header.

Spark's CSV source requires the same column order in all files and does not report dropped records. This
module splits files into records and fields with regular expressions, so all parsing stays in the JVM.
The input is any DataFrame with a binary ``content`` column, such as the output of the ``binaryFile`` source.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    expr,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from shoalkit.functions.expressions import array_literal, evaluate_once, literal_at
from shoalkit.functions.text import header_key, safe_name
from shoalkit.runtime import cores, shuffle_partitions

LATIN_1 = "ISO-8859-1"
# Field values that are treated as null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
MIN_PRESENT_FIELDS = 5
# Each file's records are distributed across partitions in chunks of this size.
RECORDS_PER_CHUNK = 1024
TASKS_PER_CORE = 4

KEPT = "kept"
TOO_LONG = "too_long"
SPARSE = "sparse"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
# A quote starts a quoted value only at the beginning of a field. An unclosed quote is literal text.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_BODY_PATTERN})"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
# Fast path: a line without quotes is a complete record. Other records are matched field by field.
_RECORD_PATTERN = (
    rf'\G(?:\r?\n)*+(?!\z)([^"\r\n]++(?=\r?\n)|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)'
)


def null_if_missing(field: str) -> Column:
    """Return the value of the SQL expression ``field``, or null if it is in ``MISSING_TOKENS``."""
    return expr(f"IF({field} IN ({_MISSING_TOKENS_SQL}), NULL, {field})")


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PREFIX_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(
        field.startswith('"') & field.rlike(_QUOTED_PREFIX_PATTERN), unquoted
    ).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _column_positions(columns: Sequence[str]) -> Column:
    """Return each column's 1-based position in ``header_keys``, or 0 if it is not in the header."""
    keys = array_literal(
        (re.sub("[^a-z0-9]", "", name.lower()) for name in columns), "string"
    )
    return transform(keys, lambda key: array_position("header_keys", key).cast("int"))


def _read_headers(
    files_df: DataFrame, keep_columns: Sequence[str], encoding: str
) -> DataFrame:
    """Parse each file's first record into a ``header`` array, skipping files with no records."""
    header_df = files_df.select(
        *keep_columns,
        evaluate_once(
            regexp_extract(decode("content", encoding), _RECORD_PATTERN, 1)
        ).alias("line"),
    )
    return header_df.filter("line != ''").select(
        *keep_columns, _fields(col("line")).alias("header")
    )


def read_header_names(
    files_df: DataFrame, keep_columns: Sequence[str], encoding: str = LATIN_1
) -> DataFrame:
    """Return one row per header field, with its sanitized column name and a flag for name collisions."""
    column_name = get("names", "position")
    return (
        _read_headers(files_df, keep_columns, encoding)
        .withColumn("names", transform("header", safe_name))
        .select(
            *keep_columns,
            "names",
            posexplode("header").alias("position", "header_text"),
        )
        .select(
            *keep_columns,
            (col("position") + 1).alias("column_no"),
            "header_text",
            column_name.alias("column_name"),
            (size("names") - size(array_remove("names", column_name)) > 1).alias(
                "collides"
            ),
        )
    )


def find_missing_columns(
    files_df: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    encoding: str = LATIN_1,
) -> DataFrame:
    """Return one row for each of ``columns`` missing from a file's header, skipping files with no header."""
    return (
        _read_headers(files_df, keep_columns, encoding)
        .withColumn("header_keys", evaluate_once(transform("header", header_key)))
        .select(
            *keep_columns,
            posexplode(_column_positions(columns)).alias("wanted", "position"),
        )
        .filter("position = 0")
        .select(
            *keep_columns, literal_at(columns, "string", "wanted").alias("column_name")
        )
    )


def _parse_records(
    files_df: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    encoding: str,
) -> DataFrame:
    """Parse files into records with fields and a status. The header is record 0; an empty file yields one null row."""
    lines_df = (
        files_df.select(
            *keep_columns,
            evaluate_once(
                regexp_extract_all(decode("content", encoding), lit(_RECORD_PATTERN))
            ).alias("lines"),
        )
        .withColumn(
            "header_keys",
            evaluate_once(transform(_fields(get("lines", 0)), header_key)),
        )
        .withColumns(
            {
                "n_columns": coalesce(array_size("header_keys"), lit(0)),
                "positions": _column_positions(columns),
            }
        )
        .select(
            *keep_columns,
            "n_columns",
            "positions",
            posexplode_outer("lines").alias("record_no", "line"),
        )
    )
    # File sizes are skewed, so repartition by chunk before the expensive field parsing.
    chunk_id = floor(col("record_no") / RECORDS_PER_CHUNK)
    num_partitions = min(
        shuffle_partitions(files_df.sparkSession),
        TASKS_PER_CORE * cores(files_df.sparkSession),
    )
    repartitioned_df = lines_df.repartition(num_partitions, keep_columns[0], chunk_id)
    num_present = expr(
        f"size(filter(fields, field -> field NOT IN ({_MISSING_TOKENS_SQL})))"
    )
    status = (
        when(size("fields") > col("n_columns"), TOO_LONG)
        .when(num_present < MIN_PRESENT_FIELDS, SPARSE)
        .otherwise(KEPT)
    )
    parsed_df = repartitioned_df.withColumn(
        "fields", evaluate_once(_fields(col("line")))
    )
    return parsed_df.withColumn("status", when(col("record_no") > 0, status))


def read_sheets(
    files_df: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    encoding: str = LATIN_1,
) -> DataFrame:
    """Return one row per data record, with its file's ``keep_columns`` and the requested ``columns`` as strings.

    Headers are matched to columns on letters and digits only, ignoring case. Missing fields and absent
    columns are null. Each row also has its ``record_no``, its raw ``fields``, the ``positions`` of the
    columns in its file (0 if absent) and a ``status``: ``too_long`` if it has more fields than the header,
    ``sparse`` if it has fewer than five non-missing fields, otherwise ``kept``.
    """
    column_exprs = {
        name: null_if_missing(f"get(fields, positions[{index}] - 1)")
        for index, name in enumerate(columns)
    }
    return (
        _parse_records(files_df, keep_columns, columns, encoding)
        .filter("record_no > 0")
        .select(
            *keep_columns,
            col("record_no").cast("bigint"),
            "status",
            "fields",
            "positions",
        )
        .withColumns(column_exprs)
    )


def count_records(
    files_df: DataFrame, keep_columns: Sequence[str], encoding: str = LATIN_1
) -> DataFrame:
    """Return total, padded and per-status record counts for each file, including empty files."""
    status = col("status")
    return (
        _parse_records(files_df, keep_columns, (), encoding)
        .groupBy(*keep_columns, "n_columns")
        .agg(
            count(status).alias("n_records"),
            count_if(status == TOO_LONG).alias("n_too_long"),
            count_if(array_size("fields") < col("n_columns")).alias("n_padded"),
            count_if(status == SPARSE).alias("n_sparse"),
            count_if(status == KEPT).alias("n_kept"),
        )
    )
