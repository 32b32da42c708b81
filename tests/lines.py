"""Builds small line tables from literal lines for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A line table with exact byte offsets: each line plus one LF."""
    rows = []
    for name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
