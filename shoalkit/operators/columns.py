"""Select and rename columns using only the schema, without reading data."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

_COMPONENT_PATTERN = re.compile(r"pc\d+", re.IGNORECASE)
# Substrings that identify result and target columns, which are never used as features.
RESULT_COLUMN_KEYWORDS = ("cluster", "label", "potability")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric columns that are not in ``exclude``."""
    exclude = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the non-numeric columns that are not in ``exclude``."""
    excluded = {*exclude, *numeric_columns(df)}
    return [name for name in df.columns if name not in excluded]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string columns that are not in ``exclude``."""
    exclude = set(exclude)
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def names_containing(names: Iterable[str], *substrings: str) -> list[str]:
    """Return the names that contain any of ``substrings``, ignoring case."""
    return [
        name
        for name in names
        if any(substring.lower() in name.lower() for substring in substrings)
    ]


def component_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the ``pc<number>`` columns in schema order, falling back to the numeric non-result columns."""
    pc_columns = [name for name in df.columns if _COMPONENT_PATTERN.fullmatch(name)]
    columns = pc_columns or numeric_columns(
        df, [*exclude, *names_containing(df.columns, *RESULT_COLUMN_KEYWORDS)]
    )
    if not columns:
        raise ValueError(f"no component or numeric feature columns among {df.columns}")
    return columns


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replace spaces with underscores and remove other special characters."""
    names = [
        re.sub(r"[^A-Za-z0-9_]", "", name.strip().replace(" ", "_")).lower()
        for name in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)
