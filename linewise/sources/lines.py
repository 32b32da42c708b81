"""Line tables: the common input of every job.

A line table has one row per line of a source file: ``file_name`` (relative
path), ``byte_offset`` (position of the line's first byte) and ``line`` (its
text without the line end). ``(file_name, byte_offset)`` orders the lines as
they appear in the files and is the meaning of "later" for last-wins rules.

Line tables are stored as Parquet; a folder of plain text files can be read
into the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "byte_offset", "line")

# The six line tables a data set holds, by the kind of file they come from.
LINE_TABLES = ("corpus_lines", "count_lines", "employee_lines", "department_lines",
               "movie_lines", "rating_lines")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table, keeping only the three line columns.

    Splits follow ``spark.sql.files.maxPartitionBytes``; only the columns a
    query uses are read.
    """
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data set folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Line table ``name`` of the data set in ``tables_dir``."""
    return read_line_table(spark, table_path(tables_dir, name))


class LineInput(str):
    """A path that says how to read it: as ``parquet``, as ``text`` or by its
    suffix (``auto``). Jobs take it wherever they take an input path."""

    format = "auto"

    def __new__(cls, path: str, format: str) -> LineInput:
        if format not in ("auto", "parquet", "text"):
            raise ValueError(f"unknown input format {format!r}")
        made = super().__new__(cls, path)
        made.format = format
        return made


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Line table from a Parquet line table or from a folder of text files.

    ``fmt`` is ``parquet``, ``text`` or ``auto`` (by the ``.parquet`` suffix); by
    default the path's own format if it is a :class:`LineInput`, else ``auto``.
    """
    fmt = fmt or (path.format if isinstance(path, LineInput) else "auto")
    if fmt == "parquet" or (fmt == "auto" and path.rstrip("/").endswith(".parquet")):
        return read_line_table(spark, path)
    if fmt not in ("auto", "text"):
        raise ValueError(f"unknown input format {fmt!r}")
    return read_text_lines(spark, path)


def _text_reader(spark: SparkSession, recursive: bool):
    reader = spark.read.option("lineSep", "\n")
    return reader.option("recursiveFileLookup", "true") if recursive else reader


def read_text_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Lines of plain text files with their file name and exact byte offset.

    Files are read in splits, in parallel. A line's offset is the sum of the
    lengths (plus LF) of all earlier lines of its file: a running sum inside
    its split plus the total of the file's earlier splits, taken from a small
    table with one row per split. Lines are assumed to end in LF. With
    ``recursive``, files in plain subfolders are read too.
    """
    raw = (_text_reader(spark, recursive).text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_row"),
                   F.col("value").alias("line"))
           .withColumn("_len", F.octet_length("line") + 1))
    in_split = (Window.partitionBy("file_name", "_split").orderBy("_row")
                .rowsBetween(Window.unboundedPreceding, -1))
    local = raw.withColumn("_before", F.coalesce(F.sum("_len").over(in_split), F.lit(0)))
    splits = raw.groupBy("file_name", "_split").agg(F.sum("_len").alias("_size"))
    earlier = (Window.partitionBy("file_name").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    bases = splits.select("file_name", "_split",
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    return (local.join(bases, ["file_name", "_split"])
            .select("file_name", (F.col("_base") + F.col("_before")).cast("bigint")
                    .alias("byte_offset"), "line"))


def scan_text_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``line``).

    LF, CR and CRLF all end a line. Splits of large files are read in
    parallel; use :func:`read_text_lines` when byte offsets are needed. With
    ``recursive``, files in plain subfolders are read too.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(path).select(F.col("value").alias("line"))
