"""Movie averages, top lists and rating validation on invented lines."""

from __future__ import annotations

import datetime as dt

from linewise.plans import ratings
from linewise.sources import records as rec
from lines import line_table


def _tie_tables(spark):
    # Invented ids chosen so that text order differs from numeric order.
    m = line_table(spark, {"movies.csv": ["movieId,title,genres", "9,Nine,Drama", "10,Ten,Drama",
                                          "11,Twin,Comedy", "12,Twin,Comedy",
                                          "13,Unrated,Drama"]})
    r = line_table(spark, {"ratings.csv": ["userId,movieId,rating,timestamp", "1,9,5.0,1",
                                           "1,10,5.0,2", "2,10,5,3", "1,11,4.0,4", "2,11,3.0,5",
                                           "1,12,2.0,6", "1,99,4.5,7"]})
    return m, r


def test_rating_reasons_cover_every_line(spark):
    # Invented lines, one per rule.
    lines = ["userId,movieId,rating,timestamp", "1,2,3.5,100", "1,2, 4 ,100,extra", "",
             "1,2", "1,2,NA,100", "x,2,3.0,100", "1,02,3.0,100", "1,2,3.0,soon",
             "1,2,3.0,99999999999999999999", "1,2,3.0,100,", "  userId,1,2,3"]
    r = line_table(spark, {"ratings.csv": lines})
    kinds = {x.line: (x.kind, x.reason) for x in rec.rating_records(r).collect()}
    assert kinds == {
        "userId,movieId,rating,timestamp": ("header", None),
        "1,2,3.5,100": ("valid", None), "1,2, 4 ,100,extra": ("valid", None),
        "": ("rejected", "too_few_fields"), "1,2": ("rejected", "too_few_fields"),
        "1,2,NA,100": ("rejected", "bad_rating"), "x,2,3.0,100": ("rejected", "bad_id"),
        "1,02,3.0,100": ("valid", None), "1,2,3.0,soon": ("rejected", "bad_timestamp"),
        "1,2,3.0,99999999999999999999": ("rejected", "bad_timestamp"),
        "1,2,3.0,100,": ("valid", None), "  userId,1,2,3": ("rejected", "bad_id")}
    assert ratings.quarantine_rating_lines(r).count() == 7
    assert ratings.parse_rating_lines(r).count() == 4
    assert ratings.rating_lines_without_headers(r).count() == len(lines) - 1
    scored = {x.movie_id for x in rec.scored_ratings(r).collect()}
    assert scored == {"2", "02", "1"}


def test_late_lines_and_current_ratings(spark):
    r = line_table(spark, {"a.csv": ["userId,movieId,rating,timestamp", "1,5,3.0,1000",
                                     "1,5,4.0,3000", "2,5,2.0,2000", "bad", "3,5,1.0,500"],
                           "b.csv": ["1,5,5.0,100"]})
    late = {(x.byte_offset, x.lag_seconds) for x in ratings.late_rating_lines(r).collect()}
    assert late == {(58, 1000), (75, 2500)}
    cur = {(x.user_id, x.movie_id): (x.rating, x.versions)
           for x in ratings.latest_rating_per_user_movie(r).collect()}
    assert cur == {("1", "5"): (4.0, 3), ("2", "5"): (2.0, 1), ("3", "5"): (1.0, 1)}
    avg = ratings.movie_average_current_ratings(r).first()
    assert (avg.raters, avg.avg_rating) == (3, 7.0 / 3)
    month = ratings.ratings_per_month(r).first()
    assert month.month == dt.date(1970, 1, 1) and month.ratings == 5


def test_late_lines_across_chunks(spark):
    from linewise.operators.windows import prior_max_in_file
    rows = [("f", i * 10, v) for i, v in enumerate([5, 3, 9, 1, 9, 2, 10, 4])]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, ts bigint")
    got = {r.byte_offset: r.seen_max for r in prior_max_in_file(df, "ts", chunk_bytes=25).collect()}
    assert got == {0: None, 10: 5, 20: 5, 30: 9, 40: 9, 50: 9, 60: 9, 70: 10}


def test_distribution_and_medians(spark):
    r = line_table(spark, {"a.csv": ["1,7,4,1", "2,7,4.0,2", "3,7,2.0,3", "4,7,5.0,4"]})
    dist = {x.rating: (x.ratings, x.share) for x in ratings.rating_distribution_per_movie(r).collect()}
    assert dist == {4.0: (2, 0.5), 2.0: (1, 0.25), 5.0: (1, 0.25)}
    med = ratings.approx_median_rating_per_movie(r).first()
    assert (med.median_rating, med.ratings) == (4.0, 4)


def test_scored_rejects_are_the_lines_averages_skip(spark):
    lines = ["userId,movieId,rating,timestamp", "1,2,3.5,100", "1,2", "", "1,2,NA,9", "3,4,5"]
    r = line_table(spark, {"ratings.csv": lines})
    got = {x.line: x.reason for x in rec.scored_rejects(r).collect()}
    assert got == {"1,2": "too_few_fields", "": "too_few_fields", "1,2,NA,9": "bad_rating"}


def test_missing_lines_read_as_empty_lines(spark):
    rows = [("r.csv", 0, None), ("r.csv", 1, "1,2,3.0,4")]
    r = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    kinds = sorted((x.byte_offset, x.kind, x.reason) for x in rec.rating_records(r).collect())
    assert kinds == [(0, "rejected", "too_few_fields"), (1, "valid", None)]
    assert rec.employee_rejects(r).count() == 2
    assert [x.reason for x in rec.count_rejects(r).collect()] == ["no_tab", "no_tab"]
    assert rec.movie_rejects(r).where("byte_offset = 0").first().reason == "too_few_fields"


def test_user_rating_sessions(spark):
    # Invented times: user 1 rates at 0s, 600s, 4000s (a 3400 s gap) and 4100 s;
    # user 2 rates twice in the same second.
    r = line_table(spark, {"a.csv": ["1,5,3.0,0", "1,6,3.0,600", "1,7,3.0,4000"],
                           "b.csv": ["1,8,3.0,4100", "2,5,1.0,50", "2,6,1.0,50"]})
    got = {x.user_id: (x.sessions, x.longest_session, x.ratings_per_session, x.ratings)
           for x in ratings.user_rating_sessions(r).collect()}
    assert got == {"1": (2, 2, 2.0, 4), "2": (1, 2, 2.0, 2)}


def test_movie_rating_trend_uses_utc_years(spark):
    # Invented times around a new year in UTC: 1999-12-31T23:59:59Z and 2000-01-01T00:00:00Z.
    r = line_table(spark, {"a.csv": ["1,5,2.0,946684799", "2,5,4.0,946684800",
                                     "3,5,5.0,946684801"]})
    got = {(x.movie_id, x.year): (x.ratings, x.avg_rating)
           for x in ratings.movie_rating_trend(r).collect()}
    assert got == {("5", 1999): (1, 2.0), ("5", 2000): (2, 4.5)}
