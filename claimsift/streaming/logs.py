"""Deduplication for event logs with late or duplicate entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsift.functions.times import as_instant


def each_once(
    log: DataFrame, entry_id: str, time: str, max_lateness: str | None
) -> DataFrame:
    """Add the event time column ``<time>_instant`` and deduplicate by entry ID and event time.

    Without ``max_lateness``, late entries are kept and state is retained indefinitely. Setting it,
    e.g. to '30 days', adds a watermark: older state is evicted and entries that arrive later than
    that may be dropped.
    """
    event_time_column = f"{time}_instant"
    events = log.withColumn(event_time_column, as_instant(col(time)))
    if max_lateness is not None:
        events = events.withWatermark(event_time_column, max_lateness)
    return events.dropDuplicates([entry_id, event_time_column])
