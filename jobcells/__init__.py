"""jobcells: regional employment statistics on Apache Spark.

The package turns landed establishment payroll records, self-employment
counts and public indicator series into annual job and wage estimates by
area and industry, masks cells that could identify an employer, and shapes
forecast inputs.  Everything is expressed with the DataFrame API so that
Catalyst plans the work and it scales from a laptop to a cluster.

Layout:

* ``functions``  - column expressions (rounding, ids, parsing).
* ``sources``    - typed table readers, incremental loaders, CSV writers,
  versioned releases and stage materialization.
* ``operators``  - DataFrame -> DataFrame building blocks, grouped by domain.
* ``plans``      - the named jobs: each reads the landed tables from a folder
  and returns the result DataFrame.
* ``streaming``  - Structured Streaming versions of the landing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
