"""Record layouts and constants shared by every job."""

from pyspark.sql import types as T

# Largest accepted event time: 9999-12-31 23:59:59 UTC in epoch seconds.
# Later values are almost always milliseconds sent by mistake; one such row
# would push a streaming watermark past all real data.
MAX_EPOCH_SECONDS = 253402300799
MIN_EPOCH_SECONDS = 0

# Window size and lateness allowance of the live job, in seconds.
DEFAULT_WINDOW_SECONDS = 10
DEFAULT_RETENTION_SECONDS = 5000

# Top-level fields a point payload may carry.  ``stats`` is accepted and
# ignored; anything else rejects the record.
PAYLOAD_FIELDS = ("metric", "tags", "timestamp", "value", "stats")

TAG_ENTRY = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])
TAG_ENTRIES = T.ArrayType(TAG_ENTRY, False)

# Archived, already decoded points.
POINT_ARCHIVE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("timestamp", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

# Raw records of the input topic, as a Kafka source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Raw records of the two output topics.
ROLLUP_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Parsed output key: series plus window bounds, ``endMs`` first as published.
WINDOW = T.StructType([
    T.StructField("endMs", T.LongType()),
    T.StructField("startMs", T.LongType()),
])
OUTPUT_KEY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("window", WINDOW),
])
STATS_FIELDS = ("count", "sum", "max", "min", "last", "avg")
STATS = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("sum", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("avg", T.DoubleType()),
])
STATS_RECORD = T.StructType(OUTPUT_KEY.fields + STATS.fields)
POINT_RECORD = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("stats", STATS),
])

# Topic names of the live job's outputs.
STATS_TOPIC = "rollup-stats"
POINTS_TOPIC = "rollup-points"

# Columns of a downsampled result with flat, comparable types.
WINDOW_STATS_COLUMNS = ("metric", "tags_json", "start_ms", "end_ms",
                        "count", "sum", "max", "min", "last", "avg")
