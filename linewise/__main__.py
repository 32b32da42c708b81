"""Command line: ``python -m linewise <job> <input paths...> <output paths...>``.

Inputs are Parquet line tables (``*.parquet``) or folders of text files.
``--conf KEY=VALUE`` passes Spark settings for the run. Exits with status 0
on success and 1 on failure; counters, when a job has any, are printed as one
JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from linewise.plans import jobs
from linewise.session import build_session
from linewise.sources.lines import LineInput

# Job name -> (function, positional argument names).
JOBS = {
    "word-count": (jobs.word_count_job, ["input", "output"]),
    "sort-word-count": (jobs.sort_word_count_job, ["input", "output", "rejected"]),
    "word-count-sorted": (jobs.word_count_sorted_job, ["input", "counts", "output"]),
    "merge-word-counts": (jobs.incremental_word_count_job, ["totals", "corpus", "output"]),
    "map-side-join": (jobs.map_side_join_job, ["employees", "departments", "output", "rejected"]),
    "reduce-side-join": (jobs.reduce_side_join_job,
                         ["employees", "departments", "output", "rejected"]),
    "secondary-sort-join": (jobs.secondary_sort_join_job,
                            ["employees", "departments", "output", "rejected"]),
    "export-departments": (jobs.department_clustered_export,
                           ["employees", "departments", "output"]),
    "top-rated": (jobs.top_rated_movies_job, ["movies", "ratings", "averages", "top", "rejected"]),
    "top-rated-from-averages": (jobs.top_rated_from_saved_averages, ["averages", "top"]),
    "apply-ratings": (jobs.apply_ratings_job, ["lines", "table", "new_table"]),
}

# The arguments that name line tables or folders of text files.
LINE_INPUTS = {"input", "totals", "corpus", "employees", "departments", "movies", "ratings", "lines"}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return its exit status."""
    parser = argparse.ArgumentParser(prog="python -m linewise", description=__doc__)
    parser.add_argument("--format", default="auto", choices=["auto", "parquet", "text"],
                        help="how to read inputs: by the .parquet suffix, or always one kind")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting for this run; may be repeated")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, args) in JOBS.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0])
        for arg in args:
            p.add_argument(arg, help="'-' for none" if arg == "table" else None)
    parsed = parser.parse_args(argv)
    fn, args = JOBS[parsed.job]
    conf = dict(item.split("=", 1) for item in parsed.conf)
    spark = build_session(f"linewise {parsed.job}", conf=conf)
    values = [LineInput(getattr(parsed, a), parsed.format) if a in LINE_INPUTS else getattr(parsed, a)
              for a in args]
    values = [None if a == "table" and v == "-" else v for a, v in zip(args, values)]
    result = fn(spark, *values)
    if result.counters:
        print(json.dumps(result.counters))
    if result.error:
        print(result.error, file=sys.stderr)
    return result.status


if __name__ == "__main__":
    sys.exit(main())
