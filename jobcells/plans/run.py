"""One estimates run over a folder of landed tables.

``EstimatesRun`` builds each stage of the annual cycle at most once per run:
stages that feed several later steps (the establishment listing, cells by
ownership, area cells, combined cells, suppression flags) are written as
Parquet tables under the run's work folder and read back, which cuts the
lineage and lets a stopped run resume from its last complete stage.
"""

from __future__ import annotations

import itertools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import disclosure, payroll, proprietors
from jobcells.session import new_work_dir
from jobcells.sources.stages import materialize
from jobcells.sources.tables import Landed


class EstimatesRun:
    """Stages of the annual estimates over the tables in ``tables_dir``.

    ``work_dir`` holds the materialized stages; give a fixed folder to resume
    a stopped run, or leave it out for a fresh folder under the session's
    checkpoint directory.  ``quarters`` replaces the landed quarterly records
    (for example a cutoff-filtered copy) while the other tables stay whole.
    Without ``names`` the establishment listing has no names and addresses.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        work_dir: str | None = None,
        quarters: DataFrame | None = None,
        resume: bool = True,
        names: bool = True,
    ):
        self.spark = spark
        self.tables = Landed(spark, tables_dir)
        self.work_dir = work_dir or new_work_dir(spark, "estimates")
        self._quarters = quarters
        self.resume = resume
        self.names = names
        self._built: dict[str, DataFrame] = {}

    def _stage(self, name: str, build, partition_by=()) -> DataFrame:
        if name not in self._built:
            self._built[name] = materialize(
                self.spark, f"{self.work_dir}/{name}", build, partition_by, reuse=self.resume
            )
        return self._built[name]

    # inputs -------------------------------------------------------------------------------
    @property
    def quarters(self) -> DataFrame:
        return self._quarters if self._quarters is not None else self.tables.establishment_quarters

    @cached_property
    def editions(self) -> list[int]:
        return payroll.industry_editions(self.tables.industry_tree)

    # payroll ------------------------------------------------------------------------------
    def establishment_years(self) -> DataFrame:
        eras = self.quarters, self.tables.legacy_establishments
        if not self.names:
            eras = payroll.digest_names(*eras)
        return self._stage(
            "establishment_years", lambda: payroll.establishment_years(*eras, self.tables.industry_tree, self.editions)
        )

    def ownership_cells(self) -> DataFrame:
        return self._stage("ownership_cells", lambda: payroll.ownership_cells(self.establishment_years()))

    def county_cells(self) -> DataFrame:
        return payroll.county_cells(self.ownership_cells())

    def area_cells(self) -> DataFrame:
        return self._stage(
            "area_cells", lambda: payroll.area_rollup(self.county_cells(), self.tables.area_counties)
        )

    def growth(self) -> DataFrame:
        return proprietors.growth_rate(self.area_cells())

    # proprietors ---------------------------------------------------------------------------
    def proprietor_county_cells(self) -> DataFrame:
        t = self.tables
        return proprietors.classify_nonemployers(t.nonemployer_counts, t.industry_tree, self.editions)

    def proprietor_area_cells(self) -> DataFrame:
        return proprietors.nonemployer_area_rollup(self.proprietor_county_cells(), self.tables.area_counties)

    def nowcast(self) -> DataFrame:
        return proprietors.nowcast_proprietors(self.proprietor_area_cells(), self.growth())

    def nowcast_to_latest(self) -> DataFrame:
        props = self._stage("proprietor_area_cells", self.proprietor_area_cells)
        area = self.area_cells()
        last_prop = props.agg(F.max("year")).first()[0]
        last_pay = area.agg(F.max("year")).first()[0]
        if last_prop is None or last_pay is None:
            return proprietors._as_double(props)
        counter = itertools.count()

        def keep(df: DataFrame) -> DataFrame:
            return materialize(self.spark, f"{self.work_dir}/nowcast_step_{next(counter)}", lambda: df, reuse=False)

        return proprietors.nowcast_proprietors_to_latest(props, self.growth(), last_prop, last_pay, keep)

    def combined(self) -> DataFrame:
        return self._stage(
            "combined_cells", lambda: proprietors.combine_job_sources(self.area_cells(), self.nowcast())
        )

    # disclosure ----------------------------------------------------------------------------
    def suppression_flags(self) -> DataFrame:
        return self._stage(
            "suppression_flags",
            lambda: disclosure.suppression_flags(self.combined(), self.tables.published_cells),
        )

    def release(self) -> DataFrame:
        return disclosure.publishable_jobs(self.suppression_flags())
