"""Card-statement analytics on Spark: ingest, clean, star schema, reports, measures."""
