"""Structured Streaming versions of the loads and monitors.

Every stream writes through ``foreachBatch`` into tables whose update is
idempotent per micro-batch: replaying a batch after a restart from the
checkpoint gives the same tables, so no change is lost or applied twice.
"""
