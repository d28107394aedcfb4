"""fleetlens: Spark DataFrame jobs for device-fleet risk data and assistant logs.

Two families of work live here:

* fleet risk analytics: advisory and field-notice exposure, lifecycle
  (last date of support), compliance findings and ratings, peer benchmarks;
* assistant log analytics: routing gaps, feedback, spans, conversation
  history, retrieval and a few Structured Streaming jobs.

Every operator takes and returns DataFrames and is built from Spark's own
Column expressions, so Catalyst plans, prunes and pushes down the work.
``fleetlens.plans`` holds the domain jobs; each ``*_job(spark, base_dir)``
reads the tables under ``base_dir`` and returns the job's result.
"""

__version__ = "0.1.0"
