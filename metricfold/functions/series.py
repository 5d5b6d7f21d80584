"""Series identity.

A series is a metric name plus a complete tag set.  Equal tag sets must give
equal keys whatever order their entries arrive in, so the key carries the
tags as an array of ``(key, value)`` entries sorted by key (UTF-8 byte order,
which is code-point order).  Tags whose value is null are dropped.  Absent
tags (null) and an empty tag set stay different series, and metric names and
tag values compare as exact text (case, spaces and Unicode form matter).

Grouping and shuffling on ``(metric, tag_entries)`` is cheaper than on a JSON
string: the text form is built only for output rows, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_COLS = ("metric", "tag_entries")


def tag_entries(tags: Column) -> Column:
    """Sorted, null-free entries of a ``MAP<STRING,STRING>``; null stays null.

    A map column holds unique keys; decoded payloads resolve repeated keys
    (last wins) before they reach this point.
    """
    kept = F.map_filter(tags, lambda k, v: v.isNotNull())
    return F.sort_array(F.map_entries(kept))


def tags_map(entries: Column) -> Column:
    """Rebuild a map from sorted entries, keeping their order."""
    return F.when(entries.isNotNull(), F.map_from_entries(entries))


def tags_json(entries: Column) -> Column:
    """Compact JSON of the tags with sorted keys; null when tags are absent."""
    return F.to_json(tags_map(entries))


def with_series(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Add the ``tag_entries`` half of the series key."""
    return df.withColumn("tag_entries", tag_entries(F.col(tags_col)))


def series_json(metric: Column, entries: Column) -> Column:
    """``{"metric":...,"tags":{...}}`` with null fields omitted."""
    return F.to_json(F.struct(metric.alias("metric"), tags_map(entries).alias("tags")))


def window_key_json(metric: Column, entries: Column, start_ms: Column, end_ms: Column) -> Column:
    """The upsert key of both outputs: series plus ``{"endMs","startMs"}``."""
    window = F.struct(end_ms.alias("endMs"), start_ms.alias("startMs"))
    return F.to_json(F.struct(metric.alias("metric"), tags_map(entries).alias("tags"),
                              window.alias("window")))
