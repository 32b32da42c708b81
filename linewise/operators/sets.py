"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(tables: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack differently shaped tables with a ``tag`` column naming each one.

    Columns missing from a table are NULL; duplicates are kept (UNION ALL).
    """
    out = None
    for name, df in tables.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_tagged needs at least one table")
    return out
