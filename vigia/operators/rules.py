"""Find/replace with a list of rules of any size.

Rules apply one after the other, in order of their text, each to what the earlier ones left. A short
list becomes one expression. A long one stays a table, indexed by the first characters of what each
rule finds: a value meets only the rules whose first characters it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.plans.roster import find_replace_expr
from vigia.session import bounded_broadcast, cut_lineage

COMPILED = 200  # rules that one expression still holds
_KEY = 4  # characters of the index; a rule that finds fewer has all of them as its key
_EDGE = r"[\p{L}\p{N}]"


def _pieces(length: int):
    """All stretches of so many characters of ``_text``."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("_text") - length + 1))
    return F.transform(starts, lambda i: F.substring(F.col("_text"), i, F.lit(length)))


def _indexed(values: DataFrame, rules: DataFrame) -> DataFrame:
    """(``_value``, ``_text``) of the values that rules change.

    Each round finds the next rule of every value that is still open and applies it, so there are as
    many rounds as the most rules that meet in one value.
    """
    literal = F.concat(F.lit(r"\Q"), F.replace("_find", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    rules = bounded_broadcast(cut_lineage(rules.withColumns({
        "_key": F.substring("_find", 1, _KEY),
        "_pattern": F.concat(F.when(F.col("_whole"), f"(?<!{_EDGE})").otherwise(""), literal,
                             F.when(F.col("_whole"), f"(?!{_EDGE})").otherwise("")),
        "_insert": F.regexp_replace("_with", r"([\\$])", r"\\$1")}), "rules"))
    open_ = cut_lineage(values.select(F.col("_value"), F.col("_value").alias("_text"), F.lit(None).cast(
        "struct<f:string,w:string>").alias("_last")), "values")
    changed, number = [], 0
    while True:
        keys = F.array_distinct(F.flatten(F.array(*map(_pieces, range(1, _KEY + 1)))))
        place = F.struct(F.col("_find").alias("f"), F.col("_with").alias("w"))
        found = (open_.withColumn("_key", F.explode(keys)).join(rules, "_key")
                 .where(F.contains("_text", F.col("_find")) & (F.col("_last").isNull() | (place > F.col("_last"))))
                 .where(~F.col("_whole") | F.regexp_like("_text", F.col("_pattern")))
                 .groupBy("_value").agg(F.min(F.struct(place.alias("place"), "_pattern", "_insert", "_text")).alias("_r")))
        open_ = cut_lineage(found.select("_value", F.regexp_replace("_r._text", F.col("_r._pattern"), F.col("_r._insert")).alias("_text"),
                                         F.col("_r.place").alias("_last")), "values")
        if open_.isEmpty():
            break
        number += 1
        changed.append(open_.select("_value", "_text", F.lit(number).alias("_n")))
    if not changed:
        return values.select("_value", F.col("_value").alias("_text")).limit(0)
    out = changed[0]
    for more in changed[1:]:
        out = out.unionByName(more)
    return out.groupBy("_value").agg(F.max_by("_text", "_n").alias("_text"))


def apply_rules(df: DataFrame, col: str, rules: DataFrame, out: str, compiled: int = COMPILED) -> DataFrame:
    """Adds ``out``: the text of ``col`` after all rules (columns find, replace, whole_word).

    Rules go in order of find, then replace. Whole-word rules only match where no letter or digit is
    before or after. Matching is case-sensitive. Rules with a NULL in find or replace, or an empty
    find, do nothing.
    """
    listed = (rules.select(F.col("find").alias("_find"), F.col("replace").alias("_with"),
                           F.coalesce("whole_word", F.lit(False)).alias("_whole"))
              .where("_find != '' AND _with IS NOT NULL").dropDuplicates(["_find", "_with"]))
    few = listed.orderBy("_find", "_with").limit(compiled + 1).collect()
    if len(few) <= compiled:
        return df.withColumn(out, find_replace_expr(as_col(col), [tuple(r) for r in few]))
    values = df.select(as_col(col).alias("_value")).where("_value != ''").distinct()
    new = bounded_broadcast(cut_lineage(_indexed(values, listed), "replaced"))
    text = F.coalesce(new["_text"], df[col]).alias(out)
    columns = [text if c == out else df[c] for c in df.columns] + [text] * (out not in df.columns)
    return df.join(new, df[col] == new["_value"], "left").select(*columns)
