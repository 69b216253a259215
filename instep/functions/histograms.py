"""Latency histogram shared by request and store operation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

# Maps each bucket's column name to its inclusive upper bound in seconds.
BUCKETS = {"le_075": 0.75, "le_090": 0.9, "le_095": 0.95, "le_099": 0.99}


def latency_histogram(seconds: Column) -> list[Column]:
    """Aggregate non-null durations into cumulative buckets, ``observed`` and ``sum_seconds``."""
    return [
        *[count_if(seconds <= bound).alias(name) for name, bound in BUCKETS.items()],
        count(seconds).alias("observed"),
        coalesce(F.sum(seconds), lit(0.0)).alias("sum_seconds"),
    ]
