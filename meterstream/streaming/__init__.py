"""Structured Streaming jobs: the same transforms as the batch jobs, run per micro-batch.

Sinks are written append-once by key inside ``foreachBatch``: a micro-batch
replayed after a failure, or a record delivered again in a later batch, never
adds a row twice. Progress lives in each query's checkpoint.
"""
