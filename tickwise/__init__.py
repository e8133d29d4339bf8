"""tickwise: daily price-panel analytics on Spark.

Load and clean daily bars of many securities, split-adjust them, compute
technical indicators, build time-ordered validation folds, train and blend
MLlib models, evaluate predictions and rank securities each day, in batch and
with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst sees one lazy plan per job.
"""

__all__ = ["schema", "session"]
