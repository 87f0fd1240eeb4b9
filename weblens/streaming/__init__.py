"""Structured Streaming jobs.

Every job reads files as they land in a folder, keeps its state in Spark's
state store under a checkpoint folder, and publishes through ``foreachBatch``
into one sub-folder per batch id.  A batch that is retried after a failure
or a restart overwrites its own sub-folder, so nothing is counted twice; the
checkpoint makes a restarted job resume after the last committed batch.
"""
