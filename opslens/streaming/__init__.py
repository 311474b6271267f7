"""Structured Streaming jobs over the probe, lag and change-feed tables.

Streams share their column expressions with the batch operators.  Results go to
sinks that survive restarts: append-mode file sinks (exactly once through the
sink log and the checkpoint) or an idempotent batch log written by
``foreachBatch`` where an aggregate is emitted in update mode.
"""
