"""Incremental Structured Streaming jobs.

Each job processes all data that has arrived since its checkpoint and then returns, so it can run
on any schedule. Exports arrive weeks late and no row may be dropped, so no job sets a watermark.
All sinks are idempotent, so a batch can safely be replayed after an interruption.
"""
