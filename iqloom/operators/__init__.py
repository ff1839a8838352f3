"""DataFrame transformations. Each operator takes DataFrames and returns a DataFrame without publishing output."""
