"""Date and time expressions: strict parsing, day arithmetic and report labels.

The log keeps its dates as text. Parsing is strict (exact layout, real calendar
date) and never throws under ANSI mode: anything else is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.cols import as_col, ColumnOrName

# Portuguese month names, January to December, used in report folders.
MONTH_NAMES_PT = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

def lit_date(value) -> Column:
    """A date literal from 'yyyy-MM-dd', a ``date`` or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def as_date(value) -> dt.date:
    """Python date from 'yyyy-MM-dd' or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def parse_day_first(c: ColumnOrName, sep: str = "/") -> Column:
    """Strict ``dd/MM/yyyy`` (two-digit day and month, four-digit year, nothing else).

    Returns NULL for other layouts (unpadded, ISO, spaces) and for impossible
    dates such as 31/02/2026.
    """
    col = as_col(c)
    s = "\\" + sep if sep in ".-/" else sep
    pattern = f"^[0-9]{{2}}{s}[0-9]{{2}}{s}[0-9]{{4}}$"
    fmt = f"dd{sep}MM{sep}yyyy"
    return F.when((F.length(col) == 10) & col.rlike(pattern), F.try_to_date(col, fmt))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Strict ``yyyy-MM-dd``; NULL otherwise."""
    col = as_col(c)
    return F.when(
        (F.length(col) == 10) & col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(col, "yyyy-MM-dd"),
    )


def parse_date_either(c: ColumnOrName) -> Column:
    """``dd/MM/yyyy`` or ``yyyy-MM-dd``, both strict."""
    return F.coalesce(parse_day_first(c), parse_iso_date(c))


def parse_datetime(c: ColumnOrName, fmt: str) -> Column:
    """Text to timestamp with a Spark datetime pattern; NULL when it does not parse."""
    return F.try_to_timestamp(as_col(c), F.lit(fmt))


def parse_clock(c: ColumnOrName) -> Column:
    """Minutes after midnight of ``H:mm`` / ``HH:mm`` text (0-23, 00-59); else NULL."""
    col = as_col(c)
    ok = col.rlike("^([01]?[0-9]|2[0-3]):[0-5][0-9]\\z")
    parts = F.split(col, ":")
    return F.when(ok, parts.getItem(0).cast("int") * 60 + parts.getItem(1).cast("int"))


def clock_hour(c: ColumnOrName) -> Column:
    """Hour of ``H:mm`` / ``HH:mm`` text; NULL when it does not parse."""
    minutes = parse_clock(c)
    return F.floor(minutes / 60).cast("int")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def date_parts(d: ColumnOrName, fmt: str = "dd/MM/yyyy") -> dict[str, Column]:
    """Day, month, year and formatted text of a date, as named columns."""
    col = as_col(d)
    return {"day": F.dayofmonth(col), "month": F.month(col), "year": F.year(col), "text": F.date_format(col, fmt)}


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(as_col(later), as_col(earlier))


def month_name_pt(d: ColumnOrName) -> Column:
    """Portuguese month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_PT]), F.month(as_col(d)))


def report_folder(root: str, d: ColumnOrName) -> Column:
    """``<root>/<yyyy>/<month name>`` for a date."""
    col = as_col(d)
    return F.concat_ws("/", F.lit(root.rstrip("/")), F.date_format(col, "yyyy"), month_name_pt(col))


def report_file(root: str, d: ColumnOrName, ext: str = "xlsx") -> Column:
    """``<root>/<yyyy>/<month name>/<dd-MM-yyyy>.<ext>`` for a date."""
    col = as_col(d)
    return F.concat(report_folder(root, col), F.lit("/"), F.date_format(col, "dd-MM-yyyy"), F.lit("." + ext))


def report_subject(title: str, d: ColumnOrName) -> Column:
    """E-mail subject: the title followed by ``dd_MM_yyyy``."""
    return F.concat(F.lit(title), F.date_format(as_col(d), "dd_MM_yyyy"))


def report_path_text(root: str, as_of) -> str:
    """The report path for one run date, as plain text (one label function for all)."""
    d = as_date(as_of)
    return f"{root.rstrip('/')}/{d.year:04d}/{MONTH_NAMES_PT[d.month - 1]}/{d:%d-%m-%Y}.xlsx"


def in_window(c: ColumnOrName, start, end) -> Column:
    """Inclusive date range."""
    return as_col(c).between(lit_date(start), lit_date(end))


def month_bounds(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month of ``as_of``."""
    d = as_date(as_of)
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)
