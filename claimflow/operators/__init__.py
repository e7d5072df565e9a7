"""General operators on DataFrames."""
