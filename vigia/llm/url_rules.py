"""URL filter rules, indexed by their rarest literal word.

A rule can only match an address that contains the rule's literal words. Each rule is filed
under the one of its words that is rarest in the addresses at hand. The words of an address
fetch the rules filed under them, and only those rules run their regular expression. So the
cost grows with the rules that are likely to match, not with the length of the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import ascii_lower

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
_WORD = "[a-z0-9]+"

# Addresses that seldom hold prose: (action, pattern). In a pattern, ^ is a place where a word
# may not go on and * is any text.
DEFAULT_PATTERNS = (
    ("block", "^casino^"), ("block", "^poker^"), ("block", "^porn^"), ("block", "^xxx^"), ("block", "^viagra^"),
    ("block", "^torrent^"), ("block", "^warez^"), ("block", "^wp-admin^"), ("block", "^wp-login^"),
    ("block", "^doubleclick^"), ("block", "/cgi-bin/"), ("block", "/cart/checkout^"),
)


def _whole_words(text: str, opens: bool, closes: bool) -> list[str]:
    """The words of a literal text that cannot be a part of a longer word in a match."""
    found = []
    for m in re.finditer(_WORD, text.lower()):
        if (m.start() > 0 or opens) and (m.end() < len(text) or closes):
            found.append(m[0])
    return found


def site_rule(action: str, rule: str) -> tuple:
    """A rule ``host/path``: fits the host and all its subdomains where the path starts with /path."""
    regex = r"^(?:[^/?#]*\.)?\Q" + rule.replace("\\E", "\\E\\\\E\\Q") + r"\E"
    return rule, action, True, len(rule), regex, _whole_words(rule, True, False) or [""]


def pattern_rule(action: str, pattern: str) -> tuple:
    """A pattern looked for anywhere in the address, without regard to case."""
    parts = re.split(r"([*^])", pattern)
    regex, literals = "(?is)", []
    for i, part in enumerate(parts):
        if part == "*":
            regex += ".*"
        elif part == "^":
            regex += "(?:(?<![a-z0-9])|(?![a-z0-9]))"
        elif part:
            regex += r"\Q" + part.replace("\\E", "\\E\\\\E\\Q") + r"\E"
            near = lambda j: 0 <= j < len(parts) and parts[j] == "^"
            literals += _whole_words(part, near(i - 1), near(i + 1))
    return pattern, action, False, len(pattern), regex, literals or [""]


def judge_urls(pages: DataFrame, sites: Iterable[tuple[str, str]],
               patterns: Iterable[tuple[str, str]] = DEFAULT_PATTERNS, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judges every row's address: id, host, path, rule, verdict and the pattern that decided.

    ``sites`` and ``patterns`` are (action, text) pairs held by the caller. The longest fitting
    site rule wins and is returned as ``rule``. Without one, the longest fitting pattern gives
    the verdict, and without that ``default`` does. Ties go to ``block``. A NULL address, or
    one without ``://``, has an empty host and path and gets the default. Rows that repeat are
    all returned.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame(
        [site_rule(*s) for s in sites] + [pattern_rule(*p) for p in patterns],
        "_text string, _action string, _site boolean, _length int, _regex string, _literals array<string>")
    part = lambda i: F.coalesce(F.regexp_extract(url_col, _ADDRESS, i), F.lit(""))
    base = pages.select(F.col(id_col), ascii_lower(part(1)).alias("host"), part(2).alias("path"), part(3).alias("_end"))
    base = base.withColumn("_address", F.concat("host", "path", "_end"))

    # Every address also has the empty word, under which rules without a literal word are filed.
    tokens = base.select("_address").distinct().select("_address", F.explode(F.array_distinct(F.array_append(
        F.regexp_extract_all(F.lower("_address"), F.lit(_WORD), 0), F.lit("")))).alias("_word"))
    # The rule list comes from the caller's memory, so it and its words fit a broadcast.
    literals = rules.select("_text", "_site", F.explode("_literals").alias("_word"))
    seen = tokens.join(F.broadcast(literals.select("_word").distinct()), "_word").groupBy("_word").count()
    rarest = (literals.join(seen, "_word", "left").groupBy("_text", "_site")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "_word"))["_word"].alias("_word")))
    index = rules.drop("_literals").join(rarest, ["_text", "_site"])

    best = (tokens.join(F.broadcast(index), "_word").where(F.expr("regexp_like(_address, _regex)"))
            .groupBy("_address").agg(F.max(F.struct("_site", "_length", "_action", "_text")).alias("_best")))
    return base.join(best, "_address", "left").select(
        id_col, "host", "path", F.when(F.col("_best._site"), F.col("_best._text")).alias("rule"),
        F.coalesce("_best._action", F.lit(default)).alias("verdict"),
        F.when(~F.col("_best._site"), F.col("_best._text")).alias("pattern"))
