"""Structured Streaming jobs: landing files and raw rows processed as they arrive.

Each job reads a stream, applies the batch operators of this package per
micro-batch (``foreachBatch``) or as a stateful aggregate, and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.
"""
