"""DataFrame operators: relational, aggregation, ranking, text, matrix,
clustering and table merging. Each takes and returns DataFrames."""
