"""Structured Streaming jobs over landed sales lines and order documents.

Sources are folders that files land in; every job keeps its progress and state
in a checkpoint folder, so a restart resumes where the last committed
micro-batch ended.  Aggregates are written with `foreachBatch` into a keyed
table (see `keyed_table`) whose versions are tied to batch ids, so a replayed
batch is never applied twice.
"""
