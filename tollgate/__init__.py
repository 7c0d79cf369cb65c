"""tollgate: screen LLM prompts for personal data, price their usage, and audit the log on Spark.

The package is a set of DataFrame -> DataFrame operators plus the jobs that bind them to
tables in a folder:

* ``tollgate.functions``  column expressions: the personal-data rules, exact money rounding,
  time parsing and text folding.
* ``tollgate.sources``    fixed-schema readers, CSV load/export, the append-only request log
  and the versioned star store.
* ``tollgate.operators``  the gate (intake, dedupe, scan, route, respond, price, log rows),
  the log -> star normalization, reports, data-quality checks and profiling.
* ``tollgate.plans``      jobs of ``(spark, folder)`` that read the tables in a folder and
  return a DataFrame, one per named query.
* ``tollgate.streaming``  Structured Streaming versions of the screen, daily usage and
  offender alerts.
"""

__version__ = "0.1.0"
