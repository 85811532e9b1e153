"""DataFrame -> DataFrame operators: filters, weekly tables, summaries, ingest and keyed changes."""
