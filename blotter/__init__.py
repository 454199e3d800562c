"""blotter: Spark jobs for police incident and arrest extracts.

The package turns raw incident (crime) and arrest extracts into published,
typed tables, links incidents to arrests by report number, and derives the
per-area scorecard, the coordinate grid behind the heat maps, hotspot
rankings and data-quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
the same code runs on a laptop in ``local[*]`` mode and on a cluster.

Layout:

* ``blotter.functions``  -- ``Column`` builders (dates, clock times, rounding).
* ``blotter.sources``    -- reading extracts and publishing tables.
* ``blotter.operators``  -- cleaning, linking, metrics, grid and quality rules.
* ``blotter.plans``      -- the jobs: each reads the four extracts from a folder
  and returns the result ``DataFrame``.
* ``blotter.streaming``  -- incremental versions of some jobs.
"""

__version__ = "0.1.0"
