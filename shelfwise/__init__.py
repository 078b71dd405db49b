"""shelfwise: weekly stock-report ingestion and inventory analytics on Apache Spark.

Report workbooks (one per assortment section and week) are decoded into sheet rows,
checked against a column contract, cleaned from locale-formatted text into typed
values and merged into a history with one row per (period, item_code).  From that
history the package derives stock value, turnover, slow and dead stock, weekly
movement and exports.

Layout:
  functions/  Column expressions: header normalisation, cell cleaners, payload JSON.
  operators/  DataFrame -> DataFrame building blocks (layout, typed rows, merge, metrics).
  sources/    Table readers, workbook scan, CSV exchange, snapshot store.
  plans/      Complete jobs, one function per job taking (spark, tables_dir).
  streaming/  Continuous ingest of a landing folder with Structured Streaming.
"""

__version__ = "0.1.0"
