"""Structured Streaming jobs: continuous ingestion of landed ratings and weather payloads.

Each job reads a file stream, processes every micro-batch with ``foreachBatch`` and
records progress in a checkpoint, so a stopped job resumes where it left off. Output is
written per micro-batch id, so a retried micro-batch rewrites the same result.
"""
