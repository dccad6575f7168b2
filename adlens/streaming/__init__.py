"""Structured Streaming versions of the running counts.

Each job reads a table as a file stream, keeps its aggregate in the
streaming state (saved in the checkpoint folder, so a restarted query
resumes where it stopped and counts every row once), and writes each
micro-batch's changed rows idempotently, so a replayed batch rewrites the
same output instead of adding to it.
"""
