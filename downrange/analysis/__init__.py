"""Reports, metrics and models built on the data layers. Each takes and returns DataFrames."""
