"""Structured Streaming jobs that keep warehouse tables up to date.

Order dates in the sources can be missing, decades old or far in the future, so these jobs use no
watermarks and never drop late data. Every stream stores its checkpoint in the warehouse folder
and writes batches idempotently, so it can be stopped and restarted at any point.
"""
