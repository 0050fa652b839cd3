"""marketlake: Spark jobs that turn landed US-equity market data into analysis-ready tables.

The package is organised as:

* ``sources``   - readers for landed inputs (tables, listing directory files, holiday pages, CSV).
* ``functions`` - column expressions shared by operators (time zones, ticker spellings, text cleaning, JSON).
* ``operators`` - DataFrame -> DataFrame building blocks (triage, flattening, membership, earnings, bars ...).
* ``plans``     - end-to-end batch jobs and their sinks (symbol master, membership snapshot, fact loads).
* ``streaming`` - Structured Streaming versions of the response ingest and the incremental bar load.
* ``jobs``      - ready-to-run entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
