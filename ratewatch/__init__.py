"""ratewatch: statistical process control charts of pooled rates across an
organisation hierarchy, built as Spark DataFrame jobs.

The library turns long-format measure feeds (one value per organisation type,
code, measure and period) into a p-chart table: pooled rates at unit, area,
region and national level, restated on today's organisation structure, with
whole-history and before/after-cutoff centre lines and 3-sigma limits.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so a whole job is one lazy plan that Catalyst optimises and the
cluster runs.  Sub-packages:

* ``ratewatch.sources``   - reading inputs with declared schemas, publishing tables
* ``ratewatch.functions`` - column expressions (code matching, safe ratios, limits)
* ``ratewatch.operators`` - relational building blocks and analytic operators
* ``ratewatch.plans``     - whole jobs of ``(spark, folder)`` that read the tables
* ``ratewatch.streaming`` - incremental jobs over feeds arriving as new files
"""

from ratewatch.spec import ChartSpec, DEFAULT_SPEC

__all__ = ["ChartSpec", "DEFAULT_SPEC"]
