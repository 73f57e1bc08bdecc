"""DataFrame transformations. Operators do not read tables themselves; callers pass in the DataFrames."""
