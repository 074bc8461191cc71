"""Reports over typed events. Each takes DataFrames and returns a DataFrame."""
