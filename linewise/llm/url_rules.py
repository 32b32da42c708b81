"""Allow and block rules for URLs, matched through hash prefixes.

A rule names a host and the beginning of a path. It fits a URL whose host is the
rule's host or a subdomain of it and whose path begins with the rule's path.

1. Every distinct (host, path) is expanded into its host suffixes combined with
   its path prefixes. Only combinations of a label count and a path length that
   some rule has are made, so the expansion follows the rules' shapes and not
   the length of the URL.
2. Expansions meet the rules in an equi-join on the first ``PREFIX_DIGITS`` hex
   digits of their SHA-256; the full digest then confirms the match.
3. The longest rule wins; of equally long ones that with the longer host, then a
   block before an allow. A URL that no rule fits gets ``default``.

All steps are built-in DataFrame functions. Verdicts are worked out once per
distinct (host, path), so URLs repeated in a large share of the rows cost one
expansion. A NULL URL, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")),
                            r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _labels(host: str) -> Column:
    return F.size(F.split(F.col(host), r"\.", -1))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (NULL if none
    fits) and the ``verdict``, which replace columns of those names.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``);
    rules with a NULL in any of them are ignored.
    """
    rules = (rules.dropna(subset=["host", "path", "action"])
             .withColumn("host", F.translate("host", _UPPER, _UPPER.lower()))
             .groupBy("host", "path").agg(F.max("action").alias("action")))
    shapes = rules.select(_labels("host").alias("labels"),
                          F.char_length("path").alias("chars")).distinct()
    # At most one shape per (label count, path length), whatever the number of rules.
    shapes = shapes.groupBy("labels").agg(F.collect_set("chars").alias("chars"))
    known = rules.select(
        F.substring(_digest(F.col("host"), F.col("path")), 1, PREFIX_DIGITS).alias("_short"),
        _digest(F.col("host"), F.col("path")).alias("_full"), "action",
        F.concat("host", "path").alias("rule"), F.char_length("host").alias("_host_chars"))

    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    urls = pages.select("host", "path").distinct().where("host != ''")
    counts = urls.withColumn("labels", F.explode(F.sequence(F.lit(1), _labels("host"))))
    expanded = (counts.join(shapes, "labels")
                .withColumn("_n", F.explode("chars"))
                .where(F.col("_n") <= F.char_length("path"))
                .withColumn("_full", _digest(F.expr("substring_index(host, '.', -labels)"),
                                             F.expr("substring(path, 1, _n)"))))
    fitting = (expanded.select("host", "path", F.substring("_full", 1, PREFIX_DIGITS).alias("_short"),
                               F.col("_full").alias("_found"))
               .join(known, "_short").where("_found = _full"))
    rank = F.struct(F.char_length("rule"), "_host_chars", "action", "rule")
    best = (fitting.groupBy("host", "path")
            .agg(F.max(F.struct(rank.alias("rank"), "rule", "action")).alias("_best")))
    return (pages.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.action", F.lit(default))})
            .drop("_best"))
