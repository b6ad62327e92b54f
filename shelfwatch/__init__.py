"""shelfwatch: track product prices and stock at scale on Spark.

Stored product pages become validated per-variant observations; observations
load into platform, item and SKU dimensions with an append-only fact history;
the history is compared snapshot to snapshot to raise price, inventory and
availability alerts, rendered as HTML digests in an outbox table.

Everything is expressed with the DataFrame API so Catalyst and AQE plan it:
Python runs on executors only for the HTML walk and the streaming state
function.
"""

__all__ = ["session", "schemas"]
