"""Structured Streaming jobs over arriving review rows and files.

Each job reads a file stream, keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into versioned tables keyed by batch id, so a
batch replayed after a stop overwrites its own version instead of adding to
the result twice.
"""
