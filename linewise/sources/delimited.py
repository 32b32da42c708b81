"""Generic readers for delimited text: by position, key/value, header filtering.

These are the building blocks the record parsers specialise: split each line
(plainly or as quoted CSV), name fields by position, and keep lines that are
too short apart instead of failing on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import fields as fx
from linewise.sources.lines import read_lines


def split_by_position(lines: DataFrame, names: Sequence[str], sep: str = ",",
                      quoted: bool = False, keep_short: bool = False) -> DataFrame:
    """Name the fields of each line by position.

    ``quoted`` reads fields as CSV with double quotes (doubled quotes escape).
    Lines with fewer fields than ``names`` are dropped unless ``keep_short``,
    which keeps them with NULL for the missing fields. Adds ``n_fields``.
    """
    if quoted:
        if sep != ",":
            raise ValueError("quoted fields are read with a comma separator")
        raw = fx.csv_fields(F.col("line"))
        parts = F.transform(raw, fx.unquote)
    else:
        parts = fx.split_fields(F.col("line"), sep)
    out = lines.withColumn("_p", parts).withColumn("n_fields", F.size("_p"))
    if not keep_short:
        out = out.where(F.col("n_fields") >= len(names))
    keep = [c for c in lines.columns if c != "line"]
    return out.select(*keep, *[fx.field(F.col("_p"), i + 1).alias(n)
                               for i, n in enumerate(names)], "n_fields")


def scan_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                   quoted: bool = False) -> DataFrame:
    """Read delimited records from a line table or text folder by position."""
    return split_by_position(read_lines(spark, path), names, sep, quoted)


def key_value(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Cut each line at its first ``sep`` into ``key`` and ``value`` ('' when absent)."""
    key, value = fx.cut_first(F.col("line"), sep)
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*keep, key.alias("key"), value.alias("value"))


def scan_key_value(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read key/value lines from a line table or text folder."""
    return key_value(read_lines(spark, path), sep)
