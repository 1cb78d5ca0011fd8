"""tostador: Spark jobs that turn raw café till data into clean, report-ready tables.

The package is organised by what each layer does:

* ``functions``  – column expressions (parsing, standardising, keys, calendar attributes).
* ``sources``    – reading CSV drop files held as lines, and writing tables and folders.
* ``operators``  – DataFrame -> DataFrame building blocks (price learning, repair,
  quality rules, star schema, snapshot diffs, merges, profiles).
* ``plans``      – the café sales flow composed from the operators, plus jobs that run
  one step over a folder of Parquet tables.
* ``streaming``  – Structured Streaming versions of ingestion and the summary report.
"""

__version__ = "0.1.0"
