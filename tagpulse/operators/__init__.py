"""DataFrame operators: lookups, topics, sentiment, filters and metrics."""
