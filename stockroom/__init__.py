"""stockroom: a PySpark library that turns landed CSV batches, API payloads and a sales
database export into keyed text tables, a star schema, reports and data-quality checks.

Every job is a plain function from DataFrames (or folder paths) to a DataFrame, so
Catalyst sees one declarative plan per job and runs it on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
