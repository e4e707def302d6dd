"""DataFrame operators over point tables: filters, deduplication, summaries, layouts."""
