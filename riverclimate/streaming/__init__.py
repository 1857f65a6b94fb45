"""Structured Streaming versions of the incremental loads.

Every stream keeps a checkpoint, so it resumes where it stopped, and writes
each micro-batch to a folder named by its batch id, so a replayed batch
overwrites its own output instead of adding to it.  The current table is a
view over those folders that keeps, per key, the row with the latest fetch
or poll time; arrival order therefore never matters.
"""
