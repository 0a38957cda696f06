"""Structured Streaming versions of the jobs: ingest, running aggregates, upserts, de-duplication.

Every stream keeps its progress in a checkpoint folder, so a stopped stream
resumes from the last committed input. Outputs are written idempotently per
micro-batch (a replayed batch overwrites its own folder), which together with
the checkpoint gives exactly-once results across stops and restarts.
"""
