"""quayside: move card data between lake tables and message queues with Spark.

Outbound, a lake dataset (Parquet or Avro) is rendered as escaped XML
fragments, spread over shards, cut into size-bounded batches and wrapped into
messages, followed by a record-count message and an end-of-transfer marker.
Inbound, queue deliveries (JSON or XML bodies) are decoded against a record
layout, key-filtered, quarantined when invalid and landed as Parquet or Avro,
in batch runs or as Structured Streaming queries.

Every step is a DataFrame or Column transformation; only sinks run actions.
Broker connectivity stays with the caller: a queue is a message table or a
streaming DataFrame with a ``payload`` column.
"""

from quayside.layouts import Layout, LayoutField

__all__ = ["Layout", "LayoutField"]
