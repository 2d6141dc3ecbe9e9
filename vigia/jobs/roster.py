"""Roster jobs: bronze landing, sheet union, typing, normalization, titles, ids, merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import normalize_id, strip_id_punctuation
from vigia.operators.keyed import create_keyed, merge_keyed
from vigia.operators.rules import apply_rules
from vigia.plans import roster as rp
from vigia.session import path_exists, read_table, work_path
from vigia.sources.workbook import read_workbooks

BATCH_ID = "roster-2026-12-31"
INGESTED_AT = dt.datetime(2026, 12, 31, 6, 0, 0, tzinfo=dt.timezone.utc)
SOURCE_PATH = "landing/rh/roster.xlsx#INDEX"
BRONZE_TABLE = "bronze_staff_roster"


def _roster(spark, data_dir):
    return read_table(spark, data_dir, "staff_roster")


def _leavers(spark, data_dir):
    return read_table(spark, data_dir, "roster_leavers")


def roster_bronze_ingest(spark: SparkSession, data_dir: str, batch_id: str = BATCH_ID,
                         ingested_at=INGESTED_AT, source_path: str = SOURCE_PATH,
                         table: str = BRONZE_TABLE, path: str | None = None) -> DataFrame:
    """The roster sheet landed as the bronze table: text cells, lineage, source checks."""
    return rp.ingest_roster_bronze(
        _roster(spark, data_dir), table, path or work_path(spark, "bronze_roster"), batch_id, ingested_at, source_path
    )


def read_roster_workbooks(spark: SparkSession, folder: str, sheet: str = "INDEX") -> DataFrame:
    """The roster sheet of every workbook in a folder as one all-text table, with each row's file.

    Columns are matched by header, so their order may differ between files.
    """
    return read_workbooks(spark, folder, sheet).select(*rp.ROSTER_COLUMNS, F.col("_source_file").alias("source_file"))


def roster_sheets_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and former staff sheets stacked by column position, tagged by sheet."""
    return rp.union_by_position([_roster(spark, data_dir), _leavers(spark, data_dir)], ["INDEX", "DESLIGADOS"])


ROSTER_SHEETS_UNION_SQL = """SELECT *, 'INDEX' AS sheet FROM staff_roster
UNION ALL SELECT *, 'DESLIGADOS' AS sheet FROM roster_leavers"""


def roster_safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster text typed: dates, staff number and active flag; bad values become NULL."""
    return rp.typed_roster(_roster(spark, data_dir))


_DATE2 = ("coalesce(CASE WHEN length({0}) = 10 AND regexp_full_match({0}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
          "THEN try_strptime({0}, '%d/%m/%Y')::DATE END, CASE WHEN length({0}) = 10 AND "
          "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({0}, '%Y-%m-%d')::DATE END)")

ROSTER_SAFE_CAST_SQL = f"""SELECT nome AS name, cpf AS tax_id, cargo AS title,
  CASE WHEN regexp_full_match(matricula, '[0-9]+') THEN TRY_CAST(matricula AS BIGINT) END AS staff_no,
  {_DATE2.format('data_admissao')} AS hired_on, {_DATE2.format('data_desligamento')} AS left_on,
  CASE WHEN status_fa IS NULL THEN NULL ELSE upper(trim(status_fa)) = 'ATIVO' END AS active
FROM staff_roster"""


def roster_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster column trimmed, white space collapsed, upper-cased; '' as NULL."""
    r = _roster(spark, data_dir)
    return r.select(*[rp.normalize_text(F.col(c)).alias(c) for c in r.columns])


ROSTER_TEXT_NORMALIZE_SQL = "SELECT " + ", ".join(
    f"nullif(upper(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '') AS {c}"
    for c in rp.ROSTER_COLUMNS
) + " FROM staff_roster"

ROSTER_BRONZE_INGEST_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}"
    for c in rp.ROSTER_COLUMNS
) + (f", TIMESTAMPTZ '2026-12-31 06:00:00+00' AS _ingested_at, '{SOURCE_PATH}' AS _source_file, "
     f"'{BATCH_ID}' AS _batch_id FROM staff_roster")


def title_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster titles with abbreviations expanded by the find/replace list."""
    rules = rp.alias_rules(read_table(spark, data_dir, "title_aliases"))
    return apply_rules(_roster(spark, data_dir).select("nome", "cargo"), "cargo", rules, "title_std")


def tax_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized taxpayer ids with a length check taken before zeros are stripped."""
    r = _roster(spark, data_dir)
    digits = strip_id_punctuation("cpf")
    return r.select(
        "nome",
        F.col("cpf").alias("tax_id"),
        digits.alias("digits"),
        normalize_id("cpf").alias("tax_id_norm"),
        F.coalesce((F.length(digits) == 11) & digits.rlike("^[0-9]{11}$"), F.lit(False)).alias("length_ok"),
        F.coalesce(F.col("cpf").rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}$") & (F.length("cpf") == 14),
                   F.lit(False)).alias("punctuated"),
    )


TAX_ID_CHECK_SQL = r"""SELECT nome, cpf AS tax_id, replace(replace(cpf, '.', ''), '-', '') AS digits,
  regexp_replace(replace(replace(cpf, '.', ''), '-', ''), '^0+', '') AS tax_id_norm,
  coalesce(regexp_full_match(replace(replace(cpf, '.', ''), '-', ''), '[0-9]{11}'), false) AS length_ok,
  coalesce(regexp_full_match(cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}'), false) AS punctuated
FROM staff_roster"""


def upsert_roster(spark: SparkSession, data_dir: str, path: str | None = None, batch: str = BATCH_ID,
                  buckets: int = 16) -> DataFrame:
    """Former-staff sheet merged into a copy of the roster by normalized taxpayer id.

    The copy at ``path`` is kept in key buckets. The first run fills it from the roster; every
    later one merges its batch and rewrites only the buckets that hold the batch's ids.
    """
    target, key = _roster(spark, data_dir), normalize_id("cpf")
    path = path or work_path(spark, "roster_merged")
    if not path_exists(spark, path):
        create_keyed(target, key, path, buckets)
    return merge_keyed(rp.union_by_position([target.limit(0), _leavers(spark, data_dir)]), key, path, batch, buckets=buckets)
