"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a warehouse and returns the started query. Given a trigger interval
(``every``), such as ``"1 minute"``, it keeps running; otherwise it processes the available data and stops. Jobs resume
from checkpoints in the warehouse. None uses a watermark: sources correct records months later, so late data must never
be dropped.
"""
