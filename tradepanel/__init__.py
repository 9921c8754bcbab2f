"""Spark jobs that turn raw trade-policy extracts into analysis-ready panels.

Two products are built from raw inputs:

* the **agreement panel**: for every year and country pair, whether a regional
  trade agreement is in force, with free-text country names resolved to ISO3
  codes (:mod:`tradepanel.plans.agreements`);
* the **tariff panel**: most-favoured-nation applied rates per year, reporter
  and product, with six Harmonized System revisions recoded to HS 2012
  (:mod:`tradepanel.plans.tariffs`).

Everything is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function that
composes with ``DataFrame.transform``; publishing a panel is a separate call
(:mod:`tradepanel.sources.partitioned`).  The ``*_job(spark, tables_dir)``
functions in :mod:`tradepanel.plans` load the input tables from a folder of
Parquet files and run one complete job each.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
