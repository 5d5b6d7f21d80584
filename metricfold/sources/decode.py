"""Decoding and validation of raw point payloads.

Each payload is parsed once into a VARIANT with a fixed set of expected
fields, and every field is then coerced the way the live job's JSON binding
does:

* ``value``: a number or numeric string becomes a double (``"NaN"`` is NaN);
  absent or null is 0.0
* ``timestamp``: a number or numeric string, truncated toward zero; absent or
  null is 0
* ``metric``: text as is, numbers and booleans as written; absent or null
  stays null
* ``tags``: an object of scalars; numbers and booleans as written, null values
  dropped, a repeated key keeps its last value; absent or null stays null and
  ``{}`` stays empty
* ``stats`` is accepted and ignored

A record that cannot be decoded gets the first reason that applies, in this
order: ``null_payload`` (SQL null or JSON ``null``), ``malformed`` (invalid
UTF-8, bad syntax or not an object), ``unknown_field``, ``bad_type``,
``bad_time`` (after truncation below 0 or above the latest time allowed).  Accepted records
have a null reason.

Parsing keeps the last of repeated object keys, which requires
``spark.sql.variant.allowDuplicateKeys``; :func:`decode_payloads` turns it on
for the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.schemas import MAX_EPOCH_SECONDS, PAYLOAD_FIELDS

REASONS = ("null_payload", "malformed", "unknown_field", "bad_type", "bad_time")

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _holds_only_text(kind: Column) -> Column:
    """Whether ``kind``, such as ``OBJECT<dc: STRING, host: STRING>``, is an object of strings.

    A name with a colon and a space in it may make this false, never true.
    """
    return kind.startswith("OBJECT") & ~kind.rlike(": (?!STRING)")


def _number_ok(v: Column, kind: Column) -> Column:
    """Absent, JSON null, a number, or a string that casts to a double."""
    return (v.isNull() | (kind == "VOID") | _is_number(kind)
            | ((kind == "STRING") & F.try_variant_get(v, "$", "double").isNotNull()))


def _quoted_numbers(text: Column) -> Column:
    """JSON text with every number in quotes, so that it is read as written: ``1.50`` stays ``1.50``."""
    before = r'((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    return F.regexp_replace(text, before + "(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def decode_payloads(records: DataFrame, payload_col: str = "value",
                    latest_s: int = MAX_EPOCH_SECONDS, repair: bool = False) -> DataFrame:
    """Add ``reason, metric, tag_entries, timestamp, value`` to raw records.

    The payload column is renamed ``payload``; every other input column is
    kept.  Decoded columns are null for rejected records.  Each payload is
    parsed once and each field's type is looked up once; the intermediate
    columns keep Catalyst from repeating that work per reference.
    ``latest_s`` is the latest event time accepted; by default the year 9999 ends it.
    With ``repair``, unknown fields are ignored, and event times after the
    year 9999 are taken as milliseconds and rounded down to seconds.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = [c if c != payload_col else "payload" for c in records.columns]
    df = records.withColumnRenamed(payload_col, "payload")
    text = F.col("payload").cast("string")
    df = df.withColumn("_v", F.try_parse_json(text))
    df = df.withColumn("_m", F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    m = F.col("_m")
    unknown = F.size(F.array_except(F.map_keys(m), F.array(*[F.lit(f) for f in PAYLOAD_FIELDS]))) > 0
    unusable = (F.when(F.col("payload").isNull(), "null_payload")
                .when(~F.is_valid_utf8(text) | F.col("_v").isNull(), "malformed")
                .when(F.is_variant_null(F.col("_v")), "null_payload")
                .when(m.isNull(), "malformed")
                .when(F.lit(not repair) & unknown, "unknown_field"))
    # The parsed payload ends here: each step copies its rows, and the fields are all that later ones need.
    df = df.select(*keep, unusable.alias("_unusable"),
                   *[m[f].alias(f"_f_{f}") for f in ("value", "timestamp", "metric", "tags")])
    df = df.select("*", *[F.schema_of_variant(F.col(f"_f_{f}")).alias(f"_k_{f}")
                          for f in ("value", "timestamp", "metric", "tags")],
                   F.try_variant_get(F.col("_f_timestamp"), "$", "decimal(38,22)" if repair else "decimal(38,24)").alias("_ts"))
    # Nearly all tag sets hold nothing but text and are read as such; only others are looked at tag by tag.
    df = df.withColumn("_text", _holds_only_text(F.col("_k_tags")))
    df = df.withColumn("_tm", F.when(~F.col("_text"), F.try_variant_get(F.col("_f_tags"), "$", "map<string,variant>")))
    df = df.withColumn("_tk", F.transform(F.map_values("_tm"), F.schema_of_variant))
    # Parsed numbers lose how they were written.  Few records have any in names or tags; only those are parsed again.
    numbers = _is_number(F.col("_k_metric")) | F.exists("_tk", _is_number)
    df = df.withColumn("_w", F.when(numbers, F.try_variant_get(F.try_parse_json(_quoted_numbers(text)), "$", "map<string,variant>")))
    df = df.withColumn("_wt", F.try_variant_get(F.col("_w")["tags"], "$", "map<string,variant>"))
    fv, ft, fm, fg = (F.col(f"_f_{f}") for f in ("value", "timestamp", "metric", "tags"))
    kv, kt, km, kg = (F.col(f"_k_{f}") for f in ("value", "timestamp", "metric", "tags"))
    tag_map, ts_dec = F.col("_tm"), F.col("_ts")

    tags_absent = fg.isNull() | (kg == "VOID")
    bad_tags = ~tags_absent & (
        ~kg.startswith("OBJECT")
        | F.exists("_tk", _is_container))
    bad_type = (~_number_ok(fv, kv) | ~_number_ok(ft, kt) | (fm.isNotNull() & _is_container(km))
                | bad_tags)

    ts_missing = ft.isNull() | (kt == "VOID")
    timestamp = F.when(ts_missing, F.lit(0).cast("bigint")).otherwise(ts_dec.cast("bigint"))
    if repair:
        timestamp = F.when(timestamp > MAX_EPOCH_SECONDS, F.floor(timestamp / 1000)).otherwise(timestamp)
    bad_time = (~ts_missing & ts_dec.isNull()) | (timestamp < 0) | (timestamp > min(latest_s, MAX_EPOCH_SECONDS))

    reason = F.coalesce("_unusable", F.when(bad_type, "bad_type").when(bad_time, "bad_time"))

    value = F.when(fv.isNull() | (kv == "VOID"), F.lit(0.0)).otherwise(F.try_variant_get(fv, "$", "double"))
    metric = F.when(fm.isNull() | (km == "VOID"), F.lit(None).cast("string")) \
        .otherwise(F.try_variant_get(F.coalesce(F.col("_w")["metric"], fm), "$", "string"))
    kept_tags = F.map_filter(F.coalesce("_wt", tag_map), lambda k, x: ~F.is_variant_null(x))
    text_tags = F.when(F.col("_text"), F.try_variant_get(fg, "$", "map<string,string>")) \
        .otherwise(F.transform_values(kept_tags, lambda k, x: F.try_variant_get(x, "$", "string")))
    entries = F.when(tags_absent, F.lit(None)).otherwise(F.sort_array(F.map_entries(text_tags)))

    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    df = df.select(*keep, "reason",
                   F.when(ok, metric).alias("metric"),
                   F.when(ok, entries).alias("tag_entries"),
                   F.when(ok, timestamp).alias("timestamp"),
                   F.when(ok, value).alias("value"))
    # A generated row keeps filters on ``reason`` above the decoding; pushed
    # below it, they would parse every payload again for each of its steps.
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def distinct_records(records: DataFrame, id_cols=("partition", "offset")) -> DataFrame:
    """One row per record identity; exact repeated rows collapse to one."""
    return records.dropDuplicates(list(id_cols))


def accepted_points(decoded: DataFrame, on_error: str = "skip") -> DataFrame:
    """The records that could be decoded.

    Others are left out, or stop the job if ``on_error`` is ``"fail"``.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error is 'skip' or 'fail', not {on_error!r}")
    accepted = F.col("reason").isNull()
    if on_error == "fail":
        accepted = F.when(accepted, True).otherwise(
            F.raise_error(F.concat(F.lit("undecodable record: "), "reason")).cast("boolean"))
    return decoded.where(accepted)


def rejected_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())
