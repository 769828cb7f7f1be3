"""Structured Streaming jobs.

Every job takes a checkpoint location, by default inside its warehouse, and a trigger ``interval``
such as ``"30 seconds"``. Without an interval it processes the available data and stops.

No job uses a watermark: events can be weeks late or dated years ahead, and none may be dropped.
"""
