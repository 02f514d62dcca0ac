"""Batch jobs that orchestrate operators, publish the results to a warehouse and record an audit trail."""
