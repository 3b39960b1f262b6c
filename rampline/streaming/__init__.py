"""Structured Streaming jobs that update tables incrementally as telemetry arrives.

A row is included based on its own timestamps, never on its micro-batch, so results do not depend
on batch boundaries or restarts. Backlog files may be in any order. Late rows that arrive after
their results were finalized are quarantined and reported. Every sink is idempotent, and each batch
reads and writes only its own data plus the state that is still open.
"""
