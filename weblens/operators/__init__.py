"""DataFrame operators: parsers, aggregations, rankings and joins."""
