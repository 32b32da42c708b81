"""Record parsers: raw lines to typed rows, with rejected lines kept apart.

Every parser keeps ``file_name`` and ``byte_offset`` so a row can be traced
back to its line and "last line wins" rules can use file order. Fields are
read by position; ids stay text and compare as text, so ``01234`` is not
``1234``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import fields as fx
from linewise.operators.aggregates import file_order, last_by_key

EMPLOYEE_FIELDS = ("emp_no", "birth_date", "first_name", "last_name", "gender",
                   "hire_date", "dept_no")

# Header markers: the first field of a header line in each file kind.
MOVIE_HEADER = "movieId"
RATING_HEADER = "userId"

POSITION = ("file_name", "byte_offset")


# ---------------------------------------------------------------- employees

def _text() -> Column:
    return fx.text_or_empty(F.col("line"))


def _employee_split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", fx.split_fields(_text()))


def employee_records(lines: DataFrame) -> DataFrame:
    """Employee lines with at least 7 comma-separated fields, by position.

    No quote handling and no header skipping: a line ``emp_no,birth_date,...``
    is an ordinary record. An eighth (trailing empty) field is ignored.
    """
    split = _employee_split(lines)
    return (split.where(F.size("_f") >= 7)
            .select(*POSITION, "line",
                    *[fx.field(F.col("_f"), i + 1).alias(name)
                      for i, name in enumerate(EMPLOYEE_FIELDS)]))


def employee_rejects(lines: DataFrame) -> DataFrame:
    """Employee lines set aside for having fewer than 7 fields."""
    split = _employee_split(lines)
    return (split.where(F.size("_f") < 7)
            .select(*POSITION, "line", F.lit("too_few_fields").alias("reason")))


def current_employees(lines: DataFrame, count_alias: str | None = None) -> DataFrame:
    """One row per emp_no: the fields of its last line in file order."""
    return last_by_key(employee_records(lines), ["emp_no"], file_order(),
                       list(EMPLOYEE_FIELDS[1:]), count_alias=count_alias)


# -------------------------------------------------------------- departments

def department_records(lines: DataFrame) -> DataFrame:
    """Department lines with at least 2 fields: dept_no and dept_name as written."""
    split = lines.withColumn("_f", fx.split_fields(_text()))
    return (split.where(F.size("_f") >= 2)
            .select(*POSITION, fx.field(F.col("_f"), 1).alias("dept_no"),
                    fx.field(F.col("_f"), 2).alias("dept_name")))


def current_departments(lines: DataFrame) -> DataFrame:
    """One name per dept_no, from its last line in file order."""
    return last_by_key(department_records(lines), ["dept_no"], file_order(), ["dept_name"])


# ------------------------------------------------------------------ ratings

# Whole-line shapes, checked with one pattern per line before any field is
# split out: a valid rating (integer, integer, decimal, integer, then any
# further fields) and a line the average jobs can score (decimal third field).
_BLANK_INT = r" *[+-]?[0-9]+ *"
_BLANK_DEC = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
VALID_RATING_LINE = ("^" + _BLANK_INT + "," + _BLANK_INT + "," + _BLANK_DEC + ","
                     + _BLANK_INT + r"(?:,|\z)")
SCORED_RATING_LINE = "^[^,]*,[^,]*," + _BLANK_DEC + r"(?:,|\z)"


def _rating_header(line: Column) -> Column:
    return fx.first_field(line) == RATING_HEADER


def _rating_fields(f: Column) -> list[Column]:
    return [fx.field(f, 1).alias("user_id"), fx.field(f, 2).alias("movie_id"),
            fx.to_double(fx.field(f, 3)).alias("rating"),
            fx.epoch_seconds_to_timestamp(fx.field(f, 4)).alias("rated_at"),
            fx.to_long(fx.field(f, 4)).alias("rated_seconds")]


def _is_valid_rating(line: Column) -> Column:
    """Valid shape, and ids and time within the 64-bit range."""
    f = fx.split_fields(line)
    return (line.rlike(VALID_RATING_LINE) & fx.to_long(fx.field(f, 1)).isNotNull()
            & fx.to_long(fx.field(f, 2)).isNotNull() & fx.to_long(fx.field(f, 4)).isNotNull())


def _rejection_reason(f: Column) -> Column:
    """First failing check of a rejected line, in the documented order."""
    f1, f2, f3, f4 = (fx.field(f, i) for i in (1, 2, 3, 4))
    return (F.when(F.size(f) < 4, "too_few_fields")
            .when(~fx.is_decimal(f3), "bad_rating")
            .when(~fx.is_integer(f1) | ~fx.is_integer(f2), "bad_id")
            .otherwise("bad_timestamp"))


def rating_records(lines: DataFrame) -> DataFrame:
    """Every rating line classified as ``header``, ``valid`` or ``rejected``.

    Columns: position, ``line``, ``kind``, ``reason`` (first failing check:
    too_few_fields, bad_rating, bad_id, bad_timestamp), ``user_id``,
    ``movie_id`` (exact text), ``rating`` (double), ``rated_at`` (UTC
    timestamp), ``rated_seconds``, and ``scored``: the looser rule of the average jobs (at
    least 3 fields and a numeric rating), which ignores ids and time.
    The detailed checks run only for lines that fail the whole-line shape.
    """
    line = _text()
    header = _rating_header(line)
    kind = F.when(header, "header").when(_is_valid_rating(line), "valid").otherwise("rejected")
    f = F.col("_f")
    return (lines.select(*POSITION, "line", kind.alias("kind"),
                         fx.split_fields(line).alias("_f"))
            .select(*POSITION, "line", "kind",
                    F.when(F.col("kind") == "rejected", _rejection_reason(f)).alias("reason"),
                    *_rating_fields(f),
                    (~header & line.rlike(SCORED_RATING_LINE)).alias("scored")))


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Valid rating lines as typed rows (at least 4 fields, ids and time integers).

    ``rated_seconds`` is the time as written; ``rated_at`` is NULL when that is
    outside the years 1 to 9999.
    """
    line = _text()
    return (lines.where(~_rating_header(line) & _is_valid_rating(line))
            .select(*POSITION, fx.split_fields(line).alias("_f"))
            .select(*POSITION, *_rating_fields(F.col("_f"))))


def rating_rejects(lines: DataFrame) -> DataFrame:
    """Rating lines that are neither headers nor valid, with the reason."""
    return (rating_records(lines).where(F.col("kind") == "rejected")
            .select(*POSITION, "line", "reason"))


def scored_ratings(lines: DataFrame) -> DataFrame:
    """Ratings as the average jobs read them: movie_id, user_id, rating.

    A line counts when it is not a header, has at least 3 fields and its
    third field is numeric; ids and time are not checked.
    """
    line = _text()
    return (lines.where(~_rating_header(line) & line.rlike(SCORED_RATING_LINE))
            .select(*POSITION, fx.split_fields(line).alias("_f"))
            .select(*POSITION, fx.field(F.col("_f"), 1).alias("user_id"),
                    fx.field(F.col("_f"), 2).alias("movie_id"),
                    fx.to_double(fx.field(F.col("_f"), 3)).alias("rating")))


def scored_rejects(lines: DataFrame) -> DataFrame:
    """Non-header lines the average jobs cannot score, with the reason:
    ``too_few_fields`` (fewer than 3) or ``bad_rating``."""
    line = _text()
    return (lines.where(~_rating_header(line) & ~line.rlike(SCORED_RATING_LINE))
            .select(*POSITION, "line",
                    F.when(F.size(fx.split_fields(line)) < 3, "too_few_fields")
                    .otherwise("bad_rating").alias("reason")))


# ------------------------------------------------------------------- movies

def movie_records(lines: DataFrame) -> DataFrame:
    """Every movie line read as CSV with double quotes, classified.

    ``kind`` is ``header`` (field 1 exactly ``movieId``), ``valid`` or
    ``rejected`` with ``reason`` ``unclosed_quote`` or ``too_few_fields``.
    ``title`` is field 2 unquoted with blanks kept; ``genres_text`` is field 3
    as written (NULL when missing).
    """
    raw = F.col("_raw")
    f1 = fx.unquote(fx.field(raw, 1))
    header = f1 == MOVIE_HEADER
    reason = (F.when(fx.has_unclosed_quote(raw), "unclosed_quote")
              .when(F.size(raw) < 2, "too_few_fields"))
    return (lines.withColumn("_raw", fx.csv_fields(_text()))
            .select(*POSITION, "line",
                    F.when(header, "header").when(reason.isNull(), "valid")
                    .otherwise("rejected").alias("kind"),
                    F.when(~header, reason).alias("reason"),
                    f1.alias("movie_id"),
                    fx.unquote(fx.field(raw, 2)).alias("title"),
                    fx.unquote(fx.field(raw, 3)).alias("genres_text")))


def movie_rejects(lines: DataFrame) -> DataFrame:
    """Movie lines that give no movie, with the reason and their position."""
    return (movie_records(lines).where(F.col("kind") == "rejected")
            .select(*POSITION, "line", "reason"))


def genre_list(genres_text: str | Column) -> Column:
    """Genres split at ``|``; empty list when missing or empty."""
    g = F.col(genres_text) if isinstance(genres_text, str) else genres_text
    return (F.when(g.isNull() | (g == ""), F.array().cast("array<string>"))
            .otherwise(F.split(g, r"\|", -1)))


def current_movies(lines: DataFrame, count_alias: str | None = None) -> DataFrame:
    """The current catalogue: one row per movie_id from its last valid line.

    Columns: movie_id, title, genres_text, genres (array).
    """
    valid = movie_records(lines).where(F.col("kind") == "valid")
    cur = last_by_key(valid, ["movie_id"], file_order(), ["title", "genres_text"],
                      count_alias=count_alias)
    return cur.withColumn("genres", genre_list("genres_text"))


def catalogue_ids(lines: DataFrame) -> DataFrame:
    """Distinct movie ids of non-header catalogue lines with at least 2 fields."""
    return (movie_records(lines)
            .where((F.col("kind") != "header") & F.col("title").isNotNull())
            .select("movie_id").distinct())


# ------------------------------------------------------------- word counts

def count_records(lines: DataFrame) -> DataFrame:
    """Word-count lines cut at the first tab.

    Columns: position, ``line``, ``word`` (text before the first tab, the
    whole line when there is none), ``value`` (text after it, '' when none),
    ``has_tab``, ``valid`` (value is a whole number after trimming) and
    ``count`` (the value as a 64-bit integer when valid).
    """
    word, value = fx.cut_first(_text(), "\t")
    return (lines.select(*POSITION, "line", word.alias("word"), value.alias("value"),
                         _text().contains("\t").alias("has_tab"))
            .withColumn("valid", F.col("has_tab") & fx.is_count(F.col("value")))
            .withColumn("count", F.when(F.col("valid"), fx.to_long(F.col("value")))))


def count_rejects(lines: DataFrame) -> DataFrame:
    """Word-count lines whose count is not a whole number, with the reason."""
    return (count_records(lines).where(~F.col("valid"))
            .select(*POSITION, "line",
                    F.when(F.col("has_tab"), "bad_count").otherwise("no_tab").alias("reason")))
