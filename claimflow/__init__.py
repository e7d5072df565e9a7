"""claimflow: Spark jobs for cleaning, checking and summarising clinician
directory, procedure utilization and quality-score data.

The package is layered:

* ``functions`` - column expressions (lenient number parsing, ZIP cuts,
  missing-value tests) that stay inside Spark's generated code.
* ``sources`` - reading and writing tables (CSV as text, Parquet, JDBC) and
  the session's shared work folder.
* ``operators`` - general DataFrame operators: key checks, profiles,
  duplicate merging, expansion of counted rows, join audits, ranking,
  connected components.
* ``plans`` - the clinical pipeline built from those operators: the event
  and summary stages, dashboard measures, dimensions, data checks, the
  correction feed and the learned models.
* ``streaming`` - Structured Streaming jobs over the correction feed.
* ``jobs`` - one runnable job per named query, each taking a session and the
  folder that holds the input tables.
"""

__version__ = "0.1.0"
