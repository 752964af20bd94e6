"""Message triage on Spark.

Learn a priority classifier from labelled short texts, score tables and
streams with it, and write the critical messages to an alert table while
setting unreadable records aside.

Subpackages:

* ``sources``   - table, CSV, JSON and NDJSON readers and writers.
* ``functions`` - column expressions (keyed draws, label and sender
  normalisation, send-time parsing, language detection).
* ``operators`` - DataFrame operators: text features, the classifier,
  evaluation, summaries, alert shaping, synthesis and validation.
* ``streaming`` - the Structured Streaming alert job.
* ``plans``     - the jobs a data team runs, each a function of
  ``(spark, data_dir)`` over the message tables in ``data_dir``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
