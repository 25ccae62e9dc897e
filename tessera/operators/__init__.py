"""DataFrame operators.  Each takes and returns DataFrames and names its columns
through parameters, so nothing is tied to one table layout."""
