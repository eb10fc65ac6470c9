"""ledgerspark: a personal-finance ledger built as Spark jobs.

Landed bank and broker CSV exports, bank-feed statements and crypto-exchange
pages are normalised with built-in column expressions, given stable ids,
loaded idempotently into Parquet tables and reported on with DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions: text trimming, number and date parsing,
  record fingerprints, rule-based categories.
* ``sources`` -- readers for the landed inputs and the source registry.
* ``operators`` -- DataFrame-to-DataFrame jobs: normalisation, validation,
  keyed merges, reports and data-quality checks.
* ``plans`` -- the warehouse (tables, versions, views), keyed loads, the sync
  jobs and ready-made jobs over a folder of landed tables.
* ``streaming`` -- Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
