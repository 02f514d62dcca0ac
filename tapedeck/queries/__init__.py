"""Every job and report, exposed as a function taking a SparkSession and a directory containing a loan feed export.

The export is read-only: jobs that write use a working copy in the session's checkpoint directory. Each module has a
matching ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
