"""Roster landing and conformance: bronze sheet with lineage, sheet union by
position, header standardization, typed columns, text normalization and
title standardization from a find/replace list.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.functions.dates import parse_date_either
from vigia.functions.text import collapse_ws, empty_to_null
from vigia.operators.sinks import write_table

# Header cells that mean "no header" in a sheet exported to a table.
_UNNAMED = re.compile(r"^(|Unnamed: ?\d+|_c\d+)$")
ACTIVE = "ATIVO"
# Columns of the roster sheet.
ROSTER_COLUMNS = (
    "nome", "cpf", "cargo", "status_fa", "status_igi", "empresa", "login_ad", "matricula", "email", "departamento",
    "data_admissao", "data_desligamento", "gestor", "gestor_email", "gestor_status",
)


def sheet_as_text(sheet: DataFrame) -> DataFrame:
    """Every cell as text, '' as NULL, header names trimmed, unnamed columns dropped."""
    cols = []
    for name in sheet.columns:
        header = name.strip()
        if _UNNAMED.match(header):
            continue
        cols.append(empty_to_null(as_col(name).cast("string")).alias(header))
    return sheet.select(*cols)


def add_ingest_metadata(df: DataFrame, batch_id: str, ingested_at: dt.datetime | str,
                        source_file: str | Column | None = None) -> DataFrame:
    """Adds the lineage columns ``_ingested_at``, ``_source_file`` and ``_batch_id``.

    Without ``source_file`` the scanned file's path (``_metadata.file_path``) is used.
    """
    ts = F.lit(ingested_at).cast("timestamp") if not isinstance(ingested_at, Column) else ingested_at
    if source_file is None:
        src = F.col("_metadata.file_path")
    elif isinstance(source_file, Column):
        src = source_file
    else:
        src = F.lit(source_file)
    return df.withColumns({"_ingested_at": ts, "_source_file": src, "_batch_id": F.lit(batch_id)})


def roster_source_checks(roster: DataFrame, status_col: str = "status_fa") -> dict[str, int]:
    """Non-empty and active-employee counts of a roster in one aggregate (bounded result)."""
    row = roster.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.upper(as_col(status_col)) == ACTIVE).alias("active"),
    ).first()
    return {"rows": row["rows"], "active": row["active"]}


def ingest_roster_bronze(sheet: DataFrame, table: str, path: str, batch_id: str, ingested_at,
                         source_path: str) -> DataFrame:
    """Lands a roster sheet as the bronze table (overwritten with schema and comment).

    Fails when the sheet is empty or has no active employee ('ATIVO' after
    upper-casing, untrimmed).
    """
    text = sheet_as_text(sheet)
    checks = roster_source_checks(text)
    if checks["rows"] == 0:
        raise ValueError("roster sheet is empty")
    if checks["active"] == 0:
        raise ValueError("roster sheet has no active employee")
    bronze = add_ingest_metadata(text, batch_id, ingested_at, source_path)
    write_table(
        bronze, table, mode="overwrite",
        comment="Staff roster as delivered (all text) with lineage columns",
        column_comments={"_ingested_at": "load time", "_source_file": "source workbook", "_batch_id": "load batch"},
        path=path,
    )
    return bronze.sparkSession.table(table)


def union_by_position(frames: list[DataFrame], tags: list[str] | None = None, tag_col: str = "sheet") -> DataFrame:
    """Stacks frames aligning columns by position under the first frame's names.

    All frames must have the same number of columns and the same types,
    otherwise a ``ValueError`` is raised. With ``tags`` each row is tagged.
    """
    first = frames[0]
    names = first.columns
    types = [f.dataType for f in first.schema.fields]
    out = None
    for i, f in enumerate(frames):
        if len(f.columns) != len(names):
            raise ValueError(f"frame {i} has {len(f.columns)} columns, expected {len(names)}")
        for j, field in enumerate(f.schema.fields):
            if field.dataType != types[j]:
                raise ValueError(
                    f"frame {i} column {j} ({field.name}) is {field.dataType.simpleString()}, "
                    f"expected {types[j].simpleString()}"
                )
        aligned = f.toDF(*names)
        if tags:
            aligned = aligned.withColumn(tag_col, F.lit(tags[i]))
        out = aligned if out is None else out.union(aligned)
    return out


def normalize_text(c: Column) -> Column:
    """Trim and collapse Unicode white space, upper-case, '' to NULL (idempotent)."""
    return empty_to_null(F.upper(collapse_ws(c)))


def typed_roster(roster: DataFrame) -> DataFrame:
    """Roster with dates parsed, staff number as integer and an active flag; bad values NULL."""
    status = F.upper(F.trim("status_fa"))
    return roster.select(
        F.col("nome").alias("name"),
        F.col("cpf").alias("tax_id"),
        F.col("cargo").alias("title"),
        F.when(F.col("matricula").rlike("^[0-9]+\\z"), F.col("matricula").try_cast("bigint")).alias("staff_no"),
        parse_date_either("data_admissao").alias("hired_on"),
        parse_date_either("data_desligamento").alias("left_on"),
        F.when(F.col("status_fa").isNull(), F.lit(None).cast("boolean")).otherwise(status == ACTIVE).alias("active"),
    )


def _quote_regex(text: str) -> str:
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def _quote_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def find_replace_expr(c: Column, aliases: list[tuple[str, str, bool]]) -> Column:
    """Applies find/replace rows in order; whole-word rows only where the match is
    neither preceded nor followed by a letter or digit. Case-sensitive."""
    out = c
    for find, replace, whole in aliases:
        if whole:
            pattern = r"(?<![\p{L}\p{N}])" + _quote_regex(find) + r"(?![\p{L}\p{N}])"
            out = F.regexp_replace(out, pattern, _quote_replacement(replace))
        else:
            out = F.replace(out, F.lit(find), F.lit(replace))
    return out


def alias_rules(aliases: DataFrame) -> DataFrame:
    """The find/replace list with one row per find (smallest replace)."""
    firsts = aliases.groupBy("find").agg(F.min(F.struct("replace", "whole_word")).alias("r"))
    return firsts.select("find", "r.replace", "r.whole_word")
