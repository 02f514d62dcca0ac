"""The storage layer: scratch space for intermediate results, and Parquet tables with atomic commits."""
