"""Zipped CSV archives: only matching members are read, records survive quoting, whole tables round-trip."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.sources.archives import scan_zip_members
from jobcells.sources.tables import PUBLISHED_CELLS, read_table
from tests.compare import assert_same_rows

ODD_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("jobs", T.DoubleType()),
        T.StructField("as_of", T.DateType()),
    ]
)


def test_odd_records_and_member_selection(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    os.makedirs(folder)
    # Made-up members: CRLF endings, a quoted comma, a quoted line break, NA, an empty field, a
    # number that does not parse, a blank line and a short record.
    odd = (
        "area,name,jobs,as_of\r\n"
        '08001,"Adams, County",12.5,2024-01-01\r\n'
        '08003,"Two\r\nLines",NA,2024-02-01\r\n'
        "\r\n"
        "08005,,x1,\r\n"
        "08007,Short\r\n"
    )
    with zipfile.ZipFile(os.path.join(folder, "2024.zip"), "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("2024.q1-q4 by_area/", "")
        z.writestr("2024.q1-q4 by_area/2024 Colorado counties.csv", odd)
        z.writestr("2024.q1-q4 by_area/2024 Utah counties.csv", "area,name,jobs,as_of\n49001,Beaver,3,2024-01-01\n")
    with zipfile.ZipFile(os.path.join(folder, "2023.zip"), "w") as z:
        z.writestr("2023 Colorado counties.csv", "area,name,jobs,as_of\n08009,Baca,1e3,2023-06-30\n")
    with open(os.path.join(folder, "README.txt"), "w") as f:
        f.write("not an archive")

    got = scan_zip_members(spark, folder, r"Colorado", ODD_SCHEMA, with_source=True, batch_rows=2)
    rows = sorted(
        (os.path.basename(r.source_archive), r.source_member, r.area, r.name, r.jobs, r.as_of) for r in got.collect()
    )
    member = "2024.q1-q4 by_area/2024 Colorado counties.csv"
    assert rows == [
        ("2023.zip", "2023 Colorado counties.csv", "08009", "Baca", 1000.0, dt.date(2023, 6, 30)),
        ("2024.zip", member, "08001", "Adams, County", 12.5, dt.date(2024, 1, 1)),
        ("2024.zip", member, "08003", "Two\r\nLines", None, dt.date(2024, 2, 1)),
        ("2024.zip", member, "08005", None, None, None),
        ("2024.zip", member, "08007", "Short", None, None),
    ]
    assert scan_zip_members(spark, folder, r"Utah", ODD_SCHEMA).columns == ["area", "name", "jobs", "as_of"]


def test_whole_table_round_trip(spark, small_dir, scratch_dir):
    cells = read_table(spark, small_dir, "published_cells")
    pdf = cells.toPandas()
    folder = os.path.join(scratch_dir, "yearly")
    os.makedirs(folder)
    # One archive per year, one member per ownership, and a member the pattern must skip.
    for year, by_year in pdf.groupby("year"):
        with zipfile.ZipFile(os.path.join(folder, f"{year}_annual.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            for own, part in by_year.groupby("own_code"):
                z.writestr(f"{year}.annual {own} cells.csv", part[PUBLISHED_CELLS.fieldNames()].to_csv(index=False))
            z.writestr(f"{year}.annual notes.txt", "area_fips,own_code\nnot,data\n")

    everything = scan_zip_members(spark, folder, r"cells\.csv$", PUBLISHED_CELLS, batch_rows=1000)
    assert everything.schema == PUBLISHED_CELLS
    assert_same_rows(everything, pdf)

    private = scan_zip_members(spark, folder, r"annual 5 cells", PUBLISHED_CELLS)
    assert_same_rows(private, cells.where(F.col("own_code") == "5").toPandas())
