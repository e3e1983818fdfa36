"""Inventory stock analytics on Spark.

The library turns a keyed log of JSON inventory events into stock levels per
SKU and location. Each counter (on hand, reserved, in transit) is floored at
zero after every event, in arrival order, so the fold is an ordered scan rather
than a sum; ``stockpile.operators.fold`` computes it exactly with window
functions and splits hot keys into offset segments so that no single task has
to hold one key's whole history.

Layout:

* ``sources``   readers for the event log, the stock-level topic, snapshots and
                the raw channel feeds, batch or streaming, with fixed schemas.
* ``functions`` column expressions shared by batch and streaming code.
* ``operators`` decoding, validation, deduplication, the stock fold, topic
                compaction, encoding, lookups and retention.
* ``plans``     report and monitoring queries and the end-to-end batch job.
* ``streaming`` the stateful streaming fold and the streaming jobs.
"""

__all__ = ["schemas"]
