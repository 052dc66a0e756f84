"""CSV round trips, typed base tables with defaults, and clustered layouts."""

from __future__ import annotations

import datetime as dt

from tallyspark import schemas
from tallyspark.sources import csv


def test_csv_round_trip_keeps_odd_text(spark, work_dir):
    # Made-up shoppers whose text exercises quoting, spaces and line breaks.
    rows = [
        (1, "  padded  ", "a@example.com", 30, "F", "North", "Email", dt.date(2024, 1, 1)),
        (2, 'quote " and, comma', None, None, None, None, None, None),
        (3, "line\nbreak", "", 0, "", "South", "Direct", dt.date(2021, 12, 31)),
        (4, "Ünïcødé ß ☃", "\\N", 121, "Other", None, "x", dt.date(2025, 2, 28)),
        (4, "Ünïcødé ß ☃", "\\N", 121, "Other", None, "x", dt.date(2025, 2, 28)),
    ]
    df = spark.createDataFrame(rows, schemas.SHOPPERS)
    csv.write_csv(df, f"{work_dir}/s")
    back = csv.read_csv(spark, f"{work_dir}/s", schemas.SHOPPERS)
    assert back.schema == schemas.SHOPPERS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
