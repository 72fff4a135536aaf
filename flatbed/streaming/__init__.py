"""Structured Streaming versions of the ingest, quarantine and flatten jobs.

Each keeps its progress in a checkpoint folder, so a stopped stream resumes where it left
off. Sinks are either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` writer keyed by batch id, so a replayed batch overwrites its own output
instead of adding to it.
"""
