"""Distributed analytics for entity timelines on Apache Spark.

A timeline is a long log of timestamped measurements per entity (a hospital
stay, a registry patient).  The package turns such logs into daily feature
panels, profiles their coverage, cuts clean cohorts, builds fixed windows and
ordered sequences, fits and evaluates outcome models and explains their
predictions with Shapley values.  Every operator is a lazy
``DataFrame -> DataFrame`` function whose column names are parameters; the
clinical jobs in :mod:`timelines.plans` compose them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
