"""holdscope: ownership-concentration analytics on Spark.

A depository publishes, every week and for every security, how many holders and
how many shares fall into each of fifteen position-size bands.  This package
turns those raw feeds, stored per-security history files and saved history
result pages into typed tables, and computes large-holder concentration,
holder-count metrics, rankings of the biggest moves, watchlists and
data-quality audits for all securities at once.

Layout:

* ``functions``  - Column-level helpers (number/date parsing, band bounds, percents).
* ``sources``    - readers and writers for the raw inputs and CSV exports.
* ``operators``  - DataFrame -> DataFrame building blocks (snapshots, reports, history).
* ``plans``      - named jobs of ``(spark, tables_dir)`` that compose the operators.
* ``streaming``  - incremental, restartable loads built on Structured Streaming.
"""

__version__ = "0.1.0"
