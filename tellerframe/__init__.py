"""Retail-bank customer analytics on Spark DataFrames.

The package reads customer profile snapshots, bank event logs with embedded
JSON payloads, a ragged product-holdings file and a social graph, and turns
them into activity summaries, region and ATM maps, data-quality checks,
cohorts, graph queries and customer segments.

Layout:

- ``functions``: Column expressions (JSON payload fields, text cleaning,
  positional splits, flag parsing, log scores).
- ``sources``: readers and writers for raw text and Parquet tables.
- ``operators``: DataFrame-to-DataFrame building blocks, grouped by subject.
- ``plans``: named analytics jobs that read the tables from a folder.
- ``streaming``: Structured Streaming versions of the activity counts.
"""

from tellerframe.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
