"""Orders that stopped moving, watched over the stream of status changes.

The state keeps one event per order: the last one that ends it (delivered or
cancelled), or else the last one of all.  A later event therefore moves an order
or takes it off the list, whatever order the events arrive in, and an event that
comes twice changes nothing.  The list is read from the state itself, so no
earlier version of it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.config import DEFAULT_AS_OF, UNKNOWN, fresh_dir
from vitrine.functions import clean_title, in_domain_or
from vitrine.schemas import ENDED, ORDER_EVENTS_SCHEMA, ORDER_STATUSES
from vitrine.streaming.common import read_stream, run_until_drained, state_on_disk


def last_events(events: DataFrame, as_of: str) -> DataFrame:
    """(order_id, last): per order the event that counts, as a struct."""
    status = in_domain_or(clean_title("order_status"), ORDER_STATUSES, UNKNOWN)
    usable = events.where(F.col("order_id").isNotNull() & (F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz")))
    event = F.struct(status.isin(ENDED).alias("ended"), "changed_at", "event_id", status.alias("order_status"))
    return usable.groupBy("order_id").agg(F.max(event).alias("last"))


def watch_orders(spark: SparkSession, stream_dir: str, work: str | None = None, as_of: str = DEFAULT_AS_OF,
                 max_idle_days: int = 7, files_per_batch: int = 1) -> DataFrame:
    """Take in all events that have arrived below ``stream_dir`` and return the orders that are stalled.

    (order_id, order_status, last_change, idle_days): orders that have not
    ended and whose last event is more than ``max_idle_days`` days before
    ``as_of``.  Calls with the same ``work`` folder go on where the last one
    stopped.  Events without an order or a time, or dated after ``as_of``, are
    ignored for good.
    """
    work = work or fresh_dir(spark, "stalled")
    checkpoint = f"{work}/checkpoint"
    events = read_stream(spark, stream_dir, ORDER_EVENTS_SCHEMA, files_per_batch)
    with state_on_disk(spark):
        run_until_drained(last_events(events, as_of), checkpoint, lambda df, _: df.write.format("noop").mode(
            "overwrite").save(), "update")
    now = F.lit(as_of).cast("timestamp_ntz")
    last = spark.read.format("statestore").load(checkpoint).select("key.order_id", "value.max.*")
    return (last.where(~F.col("ended") & (F.col("changed_at") < now - F.make_dt_interval(F.lit(max_idle_days))))
            .select("order_id", "order_status", F.col("changed_at").alias("last_change"),
                    F.timestamp_diff("DAY", F.col("changed_at"), now).cast("int").alias("idle_days")))
