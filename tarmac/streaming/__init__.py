"""Structured Streaming versions of the flight jobs.

Flights arrive as files in a landing folder, in arrival (``received_at``)
order.  Every stream keeps its progress in a checkpoint folder, so a stopped
job restarts where it stopped without losing or doubling rows.  The final
state of each sink equals the batch job over the whole feed.
"""
