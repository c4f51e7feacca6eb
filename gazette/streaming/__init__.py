"""Structured Streaming versions of the article counters and the delivery jobs.

Every stream runs from a checkpoint in a shared folder, so a restarted run
resumes where it stopped; its micro-batches write change sets keyed by batch
id (a replayed batch overwrites its own output), and the current result is
read back as the latest version of each key.
"""
