"""Data sources and sinks: landing folders, their archives, exported tables and the warehouse."""
