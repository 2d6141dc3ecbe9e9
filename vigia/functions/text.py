"""Text column expressions: id normalization, name folding, keys and cleansing.

Everything here builds built-in Spark ``Column`` expressions, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.cols import as_col, ColumnOrName


def _accent_map() -> tuple[str, str]:
    """Precomposed characters of the Basic Multilingual Plane and their base letter.

    Built from the Unicode rule: the canonical decomposition (NFD) of the
    character, with combining marks removed, is a single other character.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_map()


def strip_accents(c: ColumnOrName) -> Column:
    """Removes accents: precomposed letters map to their base, combining marks drop."""
    return F.regexp_replace(F.translate(as_col(c), _ACCENTED, _BASE), r"\p{M}", "")


def trim_ws(c: ColumnOrName) -> Column:
    """Trims Unicode white space (spaces, tabs, line breaks, ...) at both ends."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: ColumnOrName) -> Column:
    """Trims Unicode white space and collapses inner runs to one space."""
    return F.regexp_replace(trim_ws(c), r"(?U)\s+", " ")


def fold_name(c: ColumnOrName) -> Column:
    """Accent-, case- and space-insensitive form of a person's name.

    Unicode decomposition with combining marks removed, upper-cased, trimmed,
    inner white space collapsed. NULL stays NULL.
    """
    return collapse_ws(F.upper(strip_accents(c)))


def strip_id_punctuation(c: ColumnOrName) -> Column:
    """Removes every '.' and '-' (taxpayer ids written 000.000.000-00)."""
    return F.translate(as_col(c), ".-", "")


def normalize_id(c: ColumnOrName) -> Column:
    """Taxpayer id without punctuation and leading zeros; all zeros gives ''."""
    return F.regexp_replace(strip_id_punctuation(c), "^0+", "")


def is_eleven_digits(c: ColumnOrName) -> Column:
    """True when the text is exactly eleven characters 0-9 (false for NULL)."""
    col = as_col(c)
    return F.coalesce((F.length(col) == 11) & col.rlike("^[0-9]{11}$"), F.lit(False))


def prefix_flag(c: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Case-insensitive starts-with-any; NULL text gives false, no prefixes gives false."""
    text = F.upper(F.coalesce(as_col(c), F.lit("")))
    flag = F.lit(False)
    for p in prefixes:
        flag = flag | text.startswith(p.upper())
    return flag


def prefix_flag_array(c: ColumnOrName, prefixes: ColumnOrName) -> Column:
    """Like ``prefix_flag`` with the prefixes in an array column (empty array: false)."""
    text = F.upper(F.coalesce(as_col(c), F.lit("")))
    return F.coalesce(
        F.exists(as_col(prefixes), lambda p: text.startswith(F.upper(p))), F.lit(False)
    )


def composite_key(*cols: ColumnOrName, sep: str = "") -> Column:
    """Concatenates the columns with NULL taken as ''."""
    return F.concat_ws(sep, *[F.coalesce(as_col(c), F.lit("")) for c in cols])


def empty_to_null(c: ColumnOrName) -> Column:
    """'' becomes NULL; other values, including blanks of spaces, are kept."""
    col = as_col(c)
    return F.when(col != "", col)


def is_empty(c: ColumnOrName) -> Column:
    """NULL or ''."""
    col = as_col(c)
    return col.isNull() | (col == "")


def html_escape(c: ColumnOrName) -> Column:
    """Escapes &, <, >, double and single quotes for HTML text; NULL gives ''."""
    col = F.coalesce(as_col(c).cast("string"), F.lit(""))
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        col = F.replace(col, F.lit(raw), F.lit(ent))
    return col


def snake_case(name: str) -> str:
    """Lower snake_case header: accents removed, runs of non [a-z0-9] as '_'."""
    decomposed = unicodedata.normalize("NFD", name)
    plain = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")


def quote(name: str) -> str:
    """Backtick-quotes a column name so spaces, dots and brackets are safe."""
    return "`" + name.replace("`", "``") + "`"
