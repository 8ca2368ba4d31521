"""Change-risk analytics on Spark.

Predict which software changes introduce defects and measure how useful the
predictions are under a limited review budget, for many projects at once.

Sub-packages:

- ``functions``: column expressions (flags, effort, risk, hashing draws).
- ``sources``: readers and sinks for change logs, fix events, CSV exports,
  prediction files and model tables.
- ``operators``: DataFrame-in, DataFrame-out building blocks (ordering,
  folds, labels, inspection, recalls, sampling, models, boosting).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and audit jobs.
"""

from changerisk.config import FEATURES, Settings

__all__ = ["FEATURES", "Settings"]
