"""Structured Streaming versions of the daily jobs.

Every job reads a folder of file drops (each drop a folder of Parquet files
that landed together, in arrival order) with ``readStream``, records its
progress in a checkpoint folder, and writes through an exactly-once sink:
the file sink, or ``foreachBatch`` writes that replace the batch's own
output when a batch is replayed after a restart.
"""
