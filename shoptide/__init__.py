"""Order analytics on Spark.

The package turns the data work of a web shop's order pipeline into
DataFrame functions: bulk order intake and soft deletes, the transactional
outbox and its relay, enrichment of order events into a versioned fact log,
merge-on-read of that log, the four sales rollups and the reports,
dashboard panels and audits built on them.  The same functions run in batch
jobs and inside Structured Streaming micro-batches.
"""

from shoptide.config import AS_OF, ORDER_STATUSES

__all__ = ["AS_OF", "ORDER_STATUSES"]
