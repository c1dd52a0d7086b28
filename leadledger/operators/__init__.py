"""Generic operators that take DataFrames and column names and contain no business logic."""
