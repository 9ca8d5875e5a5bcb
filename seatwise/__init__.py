"""seatwise: event-booking analytics on Spark.

The library turns the data work of a conference-booking service into Spark
jobs over whole tables and streams: catalog reads with keyset paging, seat
availability, interval-overlap joins, ordered accept-or-reject rules for
batches of requests, integrity audits, snapshot updates, expiring keyed state,
and rates and gauges over service metrics.

Every operator is a plain function over DataFrames and Columns, so it composes
with ``DataFrame.transform`` and leaves planning to Catalyst.
"""

from seatwise.session import build_session, checkpoint_root, fresh_dir

__all__ = ["build_session", "checkpoint_root", "fresh_dir"]
