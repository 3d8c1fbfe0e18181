"""Structured Streaming jobs: relay, consumer, subscriptions and rollups.

All jobs are ``foreachBatch`` queries that reuse the batch operators.  Each
micro-batch writes under its batch id in overwrite mode, so a batch that is
retried after a failure replaces its own output: appends happen exactly
once per batch id, and the checkpoint makes a restarted query resume after
the last committed batch.
"""
