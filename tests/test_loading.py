"""Incremental loads, keyed merges and releases: reruns add nothing, stops lose nothing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from jobcells.plans.loading import RELEASE_SCHEMA, quarter_table
from jobcells.sources import ingest
from jobcells.sources.batches import BatchTable
from jobcells.sources.keyed import latest_versions
from jobcells.sources.releases import ReleaseExists, ReleaseStore
from jobcells.sources.tables import read_table
from tests.compare import assert_same_rows


def land_in_pieces(spark, df, folder, column, cuts):
    """Write ``df`` as one Parquet file per range of ``column`` (a landing folder)."""
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(column) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(column) < bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/piece{i}")
    return [f"{folder}/piece{i}" for i in range(len(bounds) - 1)]


def test_quarter_ingest_skips_loaded_files_and_survives_a_stop(spark, small_dir, scratch_dir, monkeypatch):
    source = read_table(spark, small_dir, "establishment_quarters")
    land_in_pieces(spark, source, f"{scratch_dir}/landing", "YEAR", [2016, 2020])
    target = f"{scratch_dir}/table"
    pattern = f"{scratch_dir}/landing/piece[01]/*.parquet"

    # First load stops after writing its rows but before committing them.
    def stop(self, batch, note):
        raise RuntimeError("stopped")

    monkeypatch.setattr(BatchTable, "commit", stop)
    with pytest.raises(RuntimeError):
        ingest.ingest_establishment_quarters(spark, pattern, target)
    monkeypatch.undo()

    first = ingest.ingest_establishment_quarters(spark, pattern, target)
    again = ingest.ingest_establishment_quarters(spark, pattern, target)
    assert first.count() == again.count() == source.where(F.col("YEAR") < 2020).count()

    everything = ingest.ingest_establishment_quarters(spark, f"{scratch_dir}/landing/piece*/*.parquet", target)
    assert_same_rows(everything, source.toPandas())
    assert os.path.isdir(f"{target}/YEAR=2013")


def test_nonemployer_vintages_load_once(spark, small_dir, scratch_dir):
    source = read_table(spark, small_dir, "nonemployer_counts")
    target = f"{scratch_dir}/nes"
    ingest.ingest_nonemployer_vintages(spark, source.where(F.col("vintage") < 2010), target)
    full = ingest.ingest_nonemployer_vintages(spark, source, target)
    again = ingest.ingest_nonemployer_vintages(spark, source, target)
    expected = source.where(F.col("vintage") >= 2000).distinct()
    assert full.count() == again.count() == expected.count()
    assert full.columns[0] == "vintage"


def test_indicator_releases_are_not_loaded_twice(spark, small_dir, scratch_dir):
    obs = read_table(spark, small_dir, "indicator_observations")
    target = f"{scratch_dir}/ind"
    sources = {s: obs.where(F.col("source") == s) for s in ("macro", "laus", "vendor")}
    once = ingest.ingest_indicator_releases(spark, sources, target).count()
    twice = ingest.ingest_indicator_releases(spark, sources, target).count()
    assert once == twice == obs.count()


def test_farm_census_reads_text_and_nested_records(spark, small_dir, scratch_dir):
    census = read_table(spark, small_dir, "farm_census")
    rows = census.toPandas()
    csv_dir, json_dir = f"{scratch_dir}/csv", f"{scratch_dir}/json"
    census.coalesce(1).write.option("header", True).csv(csv_dir)
    os.makedirs(json_dir)
    records = [{k: (None if v != v else (int(v) if k == "YEAR" else v)) for k, v in r.items()} for r in rows.to_dict("records")]
    with open(f"{json_dir}/extract.json", "w") as fh:
        json.dump({"data": records}, fh)
    from_csv = ingest.ingest_farm_census(spark, f"{csv_dir}/*.csv", f"{scratch_dir}/t1", fmt="csv")
    from_json = ingest.ingest_farm_census(spark, f"{json_dir}/*.json", f"{scratch_dir}/t2", fmt="json")
    assert_same_rows(from_csv.select(*census.columns), rows)
    assert_same_rows(from_json.select(*census.columns), rows)


def test_upsert_is_order_and_repeat_insensitive(spark, small_dir, scratch_dir):
    source = read_table(spark, small_dir, "establishment_quarters")
    expected = latest_versions(source, ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter"], "received_at").toPandas()
    pieces = [source.where(F.col("received_at") < "2018-01-01"),
              source.where((F.col("received_at") >= "2018-01-01") & (F.col("received_at") < "2022-01-01")),
              source.where(F.col("received_at") >= "2022-01-01")]
    table = quarter_table(spark, f"{scratch_dir}/keyed")
    for piece in (pieces[2], pieces[0], pieces[2], pieces[1]):
        table.merge(piece)
    assert_same_rows(table.read(), expected)


def test_release_store_refuses_silent_rewrites_and_keeps_latest_readable(spark, scratch_dir):
    store = ReleaseStore(spark, f"{scratch_dir}/releases", RELEASE_SCHEMA)
    v1 = spark.createDataFrame([(2020, "001", "10", 5.0)], RELEASE_SCHEMA)
    v2 = spark.createDataFrame([(2020, "001", "10", 6.0), (2020, "003", "10", None)], RELEASE_SCHEMA)
    store.publish(v1, 2024, "v1")
    with pytest.raises(ReleaseExists):
        store.publish(v2, 2024, "v1")
    assert [r["jobs"] for r in store.read_latest().collect()] == [5.0]

    broken = v2.withColumn("jobs", F.expr("raise_error('stopped')").cast("double"))
    with pytest.raises(Exception):
        store.publish(broken, 2024, "v2")
    assert [r["jobs"] for r in store.read_latest().collect()] == [5.0]

    store.publish(v2, 2024, "v1", overwrite=True)
    assert store.read_latest().count() == 2
    assert [(e["vintage"], e["version"]) for e in store.index()] == [(2024, "v1")]
