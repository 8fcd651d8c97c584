"""Structured Streaming jobs over landed files.

Each job reads a folder where batches land as Parquet files, records its
progress in a checkpoint folder, and writes so that a restart neither
loses nor repeats a batch: either through Spark's file sink (whose commit
log makes appends exactly-once) or through ``foreachBatch`` writes keyed by
the batch id (a retried batch overwrites its own output).
"""
