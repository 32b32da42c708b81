"""File-level views: inventories of source files and whole-file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.sets import union_tagged


def file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source file of the given line tables: lines and bytes.

    ``bytes`` is the file length: each line's UTF-8 length plus its LF.
    """
    slim = {name: df.select("file_name", "line") for name, df in tables.items()}
    return (union_tagged(slim)
            .groupBy("source", "file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
            .select("source", "file_name", "lines", "bytes"))


def whole_file_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per file: its lines in offset order, each ending in LF.

    A file becomes one row, so this suits files of ordinary size.
    """
    lines = union_tagged({n: df.select("file_name", "byte_offset", "line")
                          for n, df in tables.items()})
    content = F.concat(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("byte_offset", "line"))),
                                 lambda x: x["line"]), "\n"),
        F.lit("\n"))
    files = lines.groupBy("file_name").agg(content.alias("content"))
    return files.select("file_name", F.octet_length("content").cast("bigint").alias("length"),
                        "content")


def scan_whole_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files whole: one row per file with its path, length and text."""
    return (spark.read.text(list(paths), wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.octet_length("value").cast("bigint").alias("length"),
                    F.col("value").alias("content")))


def scan_file_inventory(spark: SparkSession, *paths: str) -> DataFrame:
    """Data files under ``paths`` as a table: path, length, modification time.

    File contents are never read; the binary-file source lists them.
    """
    return (spark.read.format("binaryFile").load(list(paths))
            .select("path", "length", "modificationTime"))


def lines_per_file(spark: SparkSession, *paths: str) -> DataFrame:
    """Number of lines in each text file under ``paths``, read in parallel splits."""
    return (spark.read.text(list(paths))
            .groupBy(F.col("_metadata.file_path").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("lines")))
