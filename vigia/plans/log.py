"""The access log: typed columns, strict event dates, look-up keys and quarantine.

The raw log arrives as text from the source database. ``conform_log`` gives the
silver shape used by every audit: the 12 log columns typed, the event date
parsed strictly from ``dd/MM/yyyy`` text, the date text rewritten with dashes,
and the five-part look-up key built from the *original* date text.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.dates import as_date, lit_date, parse_day_first
from vigia.functions.text import composite_key

# The 12 columns of the access log with their Spark SQL types.
LOG_SCHEMA = (
    ("seq", "bigint"),
    ("actor", "string"),
    ("actor_name", "string"),
    ("subject_name", "string"),
    ("subject_id", "string"),
    ("date_text", "string"),
    ("time_text", "string"),
    ("note", "string"),
    ("file", "string"),
    ("loaded_at", "timestamp"),
    ("loaded_by", "string"),
    ("active", "int"),
)
LOG_COLUMNS = [name for name, _ in LOG_SCHEMA]
CONFORMED_COLUMNS = LOG_COLUMNS + ["event_date", "lookup_key"]
GOLD_COLUMNS = ["event_date"] + LOG_COLUMNS + ["lookup_key"]

# Five parts of the look-up key, in order (the date part is the original text).
KEY_PARTS = ("actor", "actor_name", "subject_name", "subject_id", "date_text")

# Windows up to this many days are pushed to the scan as a set of date texts.
_MAX_PUSHED_DAYS = 400
# Longer ones up to this many years are pushed as a set of text ends.
_MAX_PUSHED_YEARS = 10


def typed_log(log: DataFrame) -> DataFrame:
    """The 12 log columns cast to their declared types, other columns dropped."""
    return log.select(*[F.col(n).cast(t).alias(n) for n, t in LOG_SCHEMA])


def event_date(c: str | Column = "date_text") -> Column:
    """Strict event date of the log's date text (NULL when not a real dd/MM/yyyy date)."""
    return parse_day_first(c)


def lookup_key() -> Column:
    """actor, actor_name, subject_name, subject_id and date text, NULL as '', no separator."""
    return composite_key(*KEY_PARTS)


def _window_texts(start, end) -> list[str]:
    first, last = as_date(start), as_date(end)
    days = (last - first).days
    return [(first + dt.timedelta(days=i)).strftime("%d/%m/%Y") for i in range(days + 1)]


def conform_log(log: DataFrame, start=None, end=None) -> DataFrame:
    """Silver log rows whose event date lies in ``start..end`` (inclusive).

    With no window every row with a parseable date is kept. Repeats and
    re-loads are all kept. A window of up to about a year becomes an ``IN``
    list of exact date texts, which Spark pushes into the Parquet scan; the
    set is exactly the texts that parse to a date in the window. In a longer one,
    a range on the year at the text's end drops most other rows before parsing;
    up to ten years are pushed to the scan as well.
    """
    typed = typed_log(log)
    if start is not None and end is not None:
        if as_date(start) > as_date(end):
            typed = typed.where(F.lit(False))
        elif (as_date(end) - as_date(start)).days < _MAX_PUSHED_DAYS:
            typed = typed.where(F.col("date_text").isin(_window_texts(start, end)))
        else:
            first, last = as_date(start).year, as_date(end).year
            typed = typed.where(F.substring("date_text", -4, 4).between(f"{first:04d}", f"{last:04d}"))
            if last - first < _MAX_PUSHED_YEARS:
                ends = (F.col("date_text").endswith(f"/{y:04d}") for y in range(first, last + 1))
                typed = typed.where(reduce(or_, ends))
    out = typed.withColumns(
        {
            "event_date": event_date("date_text"),
            "lookup_key": lookup_key(),
        }
    ).withColumn("date_text", F.translate("date_text", "/", "-"))
    cond = F.col("event_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_date") >= lit_date(start))
    if end is not None:
        cond = cond & (F.col("event_date") <= lit_date(end))
    return out.where(cond).select(*CONFORMED_COLUMNS)


DATE_RULES = ("date_null", "date_format", "date_invalid")


def date_rule_failures(c: str = "date_text") -> Column:
    """Array of the date rules a row breaks: NULL text, wrong layout, impossible date."""
    col = F.col(c)
    layout_ok = (F.length(col) == 10) & col.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    checks = F.array(
        F.when(col.isNull(), F.lit("date_null")),
        F.when(col.isNotNull() & ~layout_ok, F.lit("date_format")),
        F.when(layout_ok & event_date(col).isNull(), F.lit("date_invalid")),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def quarantine_bad_dates(log: DataFrame) -> DataFrame:
    """Log rows whose date text cannot be parsed, with the rules they break.

    Runs over every row, before any window filter, so these rows and
    ``conform_log`` over all dates partition the log.
    """
    return (
        typed_log(log)
        .withColumn("failed_rules", date_rule_failures("date_text"))
        .where(F.size("failed_rules") > 0)
    )


def bad_date_flag(c: str = "date_text") -> Column:
    """True when the date text is NULL or not a strict dd/MM/yyyy calendar date."""
    return event_date(c).isNull()
