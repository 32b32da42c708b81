"""linewise: batch analytics over raw line files on Spark.

The library reads files as tables of raw lines (file_name, byte_offset, line),
parses them by position, and runs word counting, joins with defined handling of
missing and duplicate keys, per-key averages, ordered and top-K reports, data
quality reports, approximate aggregates and streaming variants of the same jobs.
Every operator is a DataFrame-to-DataFrame function built from Spark's built-in
expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
