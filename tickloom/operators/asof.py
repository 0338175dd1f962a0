"""An as-of join, which Spark's DataFrame API lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tickloom.operators.ordered import with_balanced_running_aggregates


def join_as_of(probes: DataFrame, events: DataFrame, key: str, time: str) -> DataFrame:
    """Add `latest` to each probe row: the last event with the same key at or before its time, or null if none.

    `latest` is a struct of the event's time and value columns. Both sides are unioned and sorted,
    then the latest event is forward-filled, so each probe row matches at most one event.
    """
    value_columns = [name for name in events.columns if name not in (key, time)]
    timeline = (
        events.filter(col(key).isNotNull())
        .select(
            key,
            time,
            lit(False).alias("_probe"),
            struct(time, *value_columns).alias("_event"),
        )
        .unionByName(probes.withColumn("_probe", lit(True)), allowMissingColumns=True)
    )
    return (
        with_balanced_running_aggregates(
            timeline, [key], [time, "_probe"], F.max, latest=col("_event")
        )
        .filter("_probe")
        .select(*probes.columns, col("latest_before").alias("latest"))
    )
