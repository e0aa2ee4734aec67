"""DataFrame operators: each takes and returns DataFrames and adds only
built-in Spark expressions, aggregations, windows and joins to the plan."""
