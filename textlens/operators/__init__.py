"""DataFrame transformations. Operators take column names and do not read files."""
