"""Small helpers shared by the expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_col(c: ColumnOrName) -> Column:
    """A ``Column`` for a column or a (possibly odd) column name."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")
