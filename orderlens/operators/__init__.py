"""Row filters, aggregations, comparisons, rankings and cleaning jobs."""
