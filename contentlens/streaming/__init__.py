"""Structured Streaming jobs that keep the derived tables current.

Every job reads its input table as a file stream, keeps its progress in a checkpoint
under the session's ``spark.checkpoint.dir``, and writes its outputs keyed by the
micro-batch id, so a replayed batch rewrites exactly what it wrote before.
"""
