"""DataFrame transformations: each operator takes one or more DataFrames and returns a DataFrame."""
