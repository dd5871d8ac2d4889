"""Structured Streaming jobs that keep the clean table, reports and histories current.

Each job reads a folder as a stream, so new files are picked up as they land,
and records its progress in a checkpoint folder: a restarted job resumes where
it stopped, reading no file twice and skipping none. Micro-batches are merged
into catalog tables idempotently (replaying a batch gives the same table), and
every table update is one atomic publish.
"""
