"""ledgerforge: turn raw accounting books into audit-ready ledger tables with Spark.

Every operator is a function from DataFrames to a DataFrame. Many uploads
(one set of books each, keyed by ``xid``) are processed in one job: the
upload id is part of every join, grouping and ordering key.

Sub-packages:

* ``sources``   -- read raw books, upload folders and remote catalogs.
* ``functions`` -- column helpers (trimming, rounding, fingerprints) and
  distributed building blocks (ordered numbering, hierarchy closure).
* ``operators`` -- the conversion, statement, publishing and quality
  operators.
* ``plans``     -- jobs of ``(spark, root)`` that read a folder of raw
  tables and run one operator or a whole conversion.
* ``sinks``     -- partitioned ledger storage and JSON export.
* ``streaming`` -- Structured Streaming forms of ingestion and reporting.
"""

__version__ = "0.1.0"
