"""Typed readers for the landed tables.

Every table has an explicit schema: codes such as '001' are text and keep
their leading zeros, and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ESTABLISHMENT_QUARTERS = _schema(
    ("EIN", S), ("UI_ACCT_NUM", S), ("RUN", S), ("LGLNM", S), ("TRDNM", S), ("PL_ADD1", S), ("PL_ADD2", S),
    ("PL_CITY", S), ("PL_STATE", S), ("PL_ZIP", S), ("naics", S), ("OWN_CODE", S), ("CNTY", S),
    ("YEAR", I), ("Quarter", I), ("LATITUDE", D), ("LONGITUDE", D), ("M1EMP", D), ("M2EMP", D), ("M3EMP", D),
    ("TOTAL_WAGES", D), ("TAX_WAGES", D), ("received_at", T.TimestampType()),
)

LEGACY_ESTABLISHMENTS = _schema(
    ("equisesakey", S), ("naics", S), ("own_code", S), ("cnty", S), ("lglname", S), ("trdname", S),
    ("pl_add1", S), ("pl_city", S), ("pl_state", S), ("pl_zip", S), ("year", I), ("avg_emp", D), ("total_wages", D),
)

INDUSTRY_TREE = _schema(
    ("naics_year", I), ("naics6_code", S), ("naics5_code", S), ("naics4_code", S), ("naics3_code", S),
    ("sector_code", S), ("supersector_code", S), ("naics6_title", S),
)

AREA_COUNTIES = _schema(("county_fips", S), ("area_type", S), ("area_id", S))

NONEMPLOYER_COUNTS = _schema(
    ("vintage", I), ("state", S), ("county", S), ("industry_code", S), ("nestab", L), ("nrcptot", L),
    ("nestab_f", S), ("nrcptot_f", S),
)

PUBLISHED_CELLS = _schema(
    ("area_fips", S), ("own_code", S), ("industry_code", S), ("year", I), ("annual_avg_emplvl", D),
)

INDICATOR_OBSERVATIONS = _schema(
    ("source", S), ("series_id", S), ("date", T.DateType()), ("realtime_start", T.DateType()),
    ("realtime_end", T.DateType()), ("value", D),
)

SERIES_LABELS = _schema(
    ("series_id", S), ("var", S), ("naics", S), ("own_code", S), ("ind", S), ("ind_sort", I), ("description", S),
)

FARM_CENSUS = _schema(
    ("STATE_ALPHA", S), ("AGG_LEVEL_DESC", S), ("COUNTY_CODE", S), ("COUNTY_NAME", S), ("SECTOR_DESC", S),
    ("GROUP_DESC", S), ("COMMODITY_DESC", S), ("CLASS_DESC", S), ("STATISTICCAT_DESC", S), ("DOMAIN_DESC", S),
    ("UNIT_DESC", S), ("SHORT_DESC", S), ("VALUE", S), ("YEAR", I),
)

POPULATION_BY_AGE = _schema(("year", I), ("countyfips", I), ("age", I), ("totalpopulation", D))

COUNTY_DEMOGRAPHICS = _schema(
    ("datatype", S), ("year", I), ("countyfips", I), ("births", D), ("deaths", D), ("netmig", D),
    ("totalpopulation", D), ("households", D), ("totalhousingunits", D),
)

WORKFORCE_FLOWS = _schema(
    ("year", I), ("state_fips", S), ("countyfips", I), ("laborforce", D), ("cni_pop_16pl", D),
    ("net_commute", L), ("primary_jobs", L), ("all_jobs", L),
)

STATE_PAYROLL_EXTRACT = _schema(
    ("Areatype", S), ("Area", S), ("Areaname", S), ("Periodyear", I), ("Periodtype", S), ("Period", S), ("Ownership", S),
    ("OwnershipDesc", S), ("Code", S), ("Title", S), ("Naicsector", S), ("Industry", S), ("SortIndCode", I), ("Avgemp", D),
    ("Estab", L), ("Month1", D), ("Month2", D), ("Month3", D), ("Totwage", D), ("Avgwkwage", D), ("Timeperiod", S), ("Suppress", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "establishment_quarters": ESTABLISHMENT_QUARTERS,
    "legacy_establishments": LEGACY_ESTABLISHMENTS,
    "industry_tree": INDUSTRY_TREE,
    "area_counties": AREA_COUNTIES,
    "nonemployer_counts": NONEMPLOYER_COUNTS,
    "published_cells": PUBLISHED_CELLS,
    "indicator_observations": INDICATOR_OBSERVATIONS,
    "series_labels": SERIES_LABELS,
    "farm_census": FARM_CENSUS,
    "population_by_age": POPULATION_BY_AGE,
    "county_demographics": COUNTY_DEMOGRAPHICS,
    "workforce_flows": WORKFORCE_FLOWS,
    "state_payroll_extract": STATE_PAYROLL_EXTRACT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Landed:
    """The landed tables of one folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
