"""Parsing and formatting expressions: splitting, JSON, XML, money and conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.cols import ColumnOrName, as_col


def text_to_columns(df: DataFrame, col: str, delim: str, names: Sequence[str]) -> DataFrame:
    """Splits text into n columns (missing parts are NULL; the delimiter is literal)."""
    import re

    parts = F.split(as_col(col), re.escape(delim), -1)
    return df.withColumns({name: F.get(parts, i) for i, name in enumerate(names)})


def text_to_rows(df: DataFrame, col: str, delim: str, name: str = "part", pos: str = "position") -> DataFrame:
    """One row per part of the text, with its position (0-based)."""
    import re

    return df.select("*", F.posexplode(F.split(as_col(col), re.escape(delim), -1)).alias(pos, name))


def json_parse(c: ColumnOrName, schema: str) -> Column:
    """JSON text to a struct with a declared schema (fields of a wrong type are NULL)."""
    return F.from_json(as_col(c), schema)


def json_path(c: ColumnOrName, path: str) -> Column:
    """One value by JSON path, as text."""
    return F.get_json_object(as_col(c), path)


def xml_path(c: ColumnOrName, path: str) -> Column:
    """One value by XPath, as text ('' when absent)."""
    return F.xpath_string(as_col(c), F.lit(path))


def money(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Fixed-point decimal value (exact arithmetic downstream)."""
    return as_col(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Rounds a decimal half-up to ``scale`` places."""
    return F.round(as_col(c), scale)


def case_when(branches: Sequence[tuple[Column, Column | object]], default=None) -> Column:
    """IF / ELSEIF / ELSE as one ``CASE`` expression."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d
