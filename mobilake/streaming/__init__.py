"""Structured Streaming versions of the ingest jobs and the incrementally maintained marts.

Every query is checkpointed: stopping it and starting it again with the same
checkpoint folder resumes where it left off, and the file sink or the
per-batch overwrite keeps the output exactly-once.
"""
