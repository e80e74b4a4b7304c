"""quayside: land raw data in analytics-ready tables with Spark.

Batch loads from JDBC databases (full and incremental), decoding of JSON and
registry-framed Avro message streams with checkpointed Structured Streaming,
bronze-table management (partitioned writes, controlled schema evolution,
catalog registration and tags, retention reports) and access reconciliation
(users, groups, memberships and ACL documents) — all as DataFrame jobs.
"""

__version__ = "0.1.0"
