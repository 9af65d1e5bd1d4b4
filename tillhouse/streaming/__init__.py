"""Streaming jobs that incrementally update tables as files arrive.

Each job processes the available data and stops, or keeps running if `check_every` is set. When
restarted on the same warehouse, it resumes from its checkpoint. No job uses a watermark, because
late rows must never be dropped: results do not depend on arrival order, batch boundaries or
restarts.
"""
