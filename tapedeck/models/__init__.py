"""Models that learn the feed's normal patterns to detect anomalies that static validation rules miss.

Each model is an aggregate table that is saved to the warehouse and read back for scoring. Fitting uses exact medians
and integer sums, so the result is deterministic regardless of partitioning.
"""
