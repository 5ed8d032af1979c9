"""Sensor messages: decode, validate and route a raw JSON topic.

Messages arrive as Kafka delivers them (``value`` bytes plus ``partition``,
``offset`` and broker ``timestamp``). Decoding parses the payload once into a
VARIANT and checks the JSON type of each field, so "a JSON number or a string
holding a decimal number" is tested exactly instead of through lossy casts.
All decoding is built-in Column expressions; the same functions serve batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tessera.functions.dates import parse_ts
from tessera.sources.schemas import SENSOR_MESSAGES

# Declared payload of a sensor message: each field and the type it decodes to.
PAYLOAD_SCHEMA = T.StructType([T.StructField("type", T.StringType()),
                               T.StructField("value", T.DoubleType()),
                               T.StructField("timestamp", T.TimestampNTZType())])

READING_TYPES = ("temperature", "humidity")
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?\z"
MALFORMED_REASONS = ("bad_json", "missing_field", "bad_value", "bad_timestamp")


def _field(v: Column, name: str) -> Column:
    """Top-level field as a VARIANT: SQL NULL when absent, variant null when
    the JSON value is null."""
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _as_string(x: Column) -> Column:
    """The variant as text when it holds a JSON string, else NULL."""
    return F.when(_kind(x) == "STRING", F.variant_get(x, "$", "string"))


def _present(x: Column) -> Column:
    return x.isNotNull() & ~F.is_variant_null(x)


def decode(messages: DataFrame) -> DataFrame:
    """Add decoded columns to raw messages.

    ``payload`` (UTF-8 text), ``message_type`` (the type field when it is a
    JSON string), ``reason`` (first failing check among bad_json,
    missing_field, bad_value, bad_timestamp; NULL for a complete record),
    ``reading_ts`` and ``reading_value``.

    The whole payload has to be one JSON object; one that repeats a key has no
    defined content and counts as bad_json. Fields are decoded to the types of ``PAYLOAD_SCHEMA``. The payload is
    parsed once; each later step reads the columns of the step before, so
    no expression is evaluated twice per message.
    """
    payload = F.col("value").cast("string")
    # The parser ignores what follows a value. Inside an array and inside an
    # object, anything after the payload breaks one of the two.
    alone = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    parsed = messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("raw_value"), payload.alias("payload"),
        F.when(alone, F.variant_get(inside, "$.v", "variant")).alias("v"))
    # valid JSON whose first non-blank character is "{" is an object
    fields = parsed.select(
        "partition", "offset", "broker_ts", "raw_value", "payload",
        (F.col("v").isNotNull() & F.col("payload").rlike(r"^\s*\{")).alias("is_object"),
        _field(F.col("v"), "type").alias("t"), _field(F.col("v"), "value").alias("val"),
        _field(F.col("v"), "timestamp").alias("ts"))
    kinds = fields.select(
        "partition", "offset", "broker_ts", "raw_value", "payload", "is_object",
        (_present(F.col("t")) & _present(F.col("val")) & _present(F.col("ts"))).alias("complete"),
        _as_string(F.col("t")).alias("t_text"), _kind(F.col("val")).alias("val_kind"),
        _as_string(F.col("val")).alias("val_text"), "val",
        _as_string(F.col("ts")).alias("ts_text"))
    values = kinds.select(
        "*",
        (F.col("val_kind").rlike(NUMERIC_VARIANT)).alias("val_numeric"),
        parse_ts(F.col("ts_text")).alias("ts_parsed"))
    val_ok = F.col("val_numeric") | F.coalesce(F.col("val_text").rlike(DECIMAL_TEXT), F.lit(False))
    reason = (F.when(~F.col("is_object"), "bad_json")
              .when(~F.col("complete"), "missing_field")
              .when(~val_ok, "bad_value")
              .when(F.col("ts_parsed").isNull(), "bad_timestamp"))
    value_d = F.when(F.col("val_numeric"), F.variant_get(F.col("val"), "$", "double")) \
        .otherwise(F.col("val_text").try_cast("double"))
    typed = {f.name: f.dataType for f in PAYLOAD_SCHEMA.fields}
    return values.select(
        "partition", "offset", "broker_ts", "raw_value", "payload",
        F.when(F.col("is_object"), F.col("t_text")).cast(typed["type"]).alias("message_type"),
        reason.alias("reason"),
        F.col("ts_parsed").cast(typed["timestamp"]).alias("reading_ts"),
        value_d.cast(typed["value"]).alias("reading_value"))


def keep_rows(decoded: DataFrame, condition: Column, *cols: Column | str) -> DataFrame:
    """Rows of ``decoded`` where ``condition`` holds, projected to ``cols``.

    Written as a generator over a zero-or-one element array instead of a
    ``where``: a filter on decoded columns would be pushed below the decoding
    projection with every decoded field re-expanded (the JSON parsed once per
    reference), while a generator keeps the decoding in one projection where
    shared subexpressions are evaluated once.
    """
    return decoded.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def readings(decoded: DataFrame, types=READING_TYPES) -> DataFrame:
    """Complete records whose type is exactly one of ``types``."""
    return keep_rows(decoded,
                     F.col("reason").isNull() & F.col("message_type").isin(list(types)),
                     F.col("partition"), F.col("offset"),
                     F.col("message_type").alias("reading_type"), F.col("reading_ts"),
                     F.col("reading_value").alias("value"), F.col("broker_ts"))


def malformed(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded into a complete record, with reason."""
    return keep_rows(decoded, F.col("reason").isNotNull(), F.col("partition"), F.col("offset"),
                     F.col("payload"), F.col("reason"))


def routed(decoded: DataFrame, types=READING_TYPES) -> DataFrame:
    """Messages to forward to ``topic_<type>``, bytes unchanged; only the
    type is checked here, completeness is the consumers' business."""
    return keep_rows(decoded, F.col("message_type").isin(list(types)),
                     F.col("partition"), F.col("offset"),
                     F.concat(F.lit("topic_"), F.col("message_type")).alias("out_topic"),
                     F.col("raw_value").alias("value"))


def type_counts(decoded: DataFrame) -> DataFrame:
    """Messages per payload type (NULL: unreadable or no string type)."""
    return (decoded.groupBy("message_type").agg(F.count(F.lit(1)).alias("messages"))
            .orderBy(F.desc("messages"), F.asc_nulls_last("message_type")))


def late_readings(decoded: DataFrame, lag_seconds: float = 300.0) -> DataFrame:
    """Readings whose broker time exceeds the payload time by more than
    ``lag_seconds``."""
    r = readings(decoded)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("reading_ts"), F.col("broker_ts"))
    return (r.withColumn("lag_us", lag_us)
            .where(F.col("lag_us") > F.lit(int(lag_seconds * 1_000_000)))
            .select("partition", "offset", "reading_type", "reading_ts", "broker_ts",
                    (F.col("lag_us") / F.lit(1_000_000.0)).alias("lag_seconds")))


# --------------------------------------------------------------------------
# streams
# --------------------------------------------------------------------------

def read_messages(spark: SparkSession, source: str | None = None, *, kafka: dict | None = None,
                  table: str = "sensor_messages.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw topic as a streaming DataFrame, from the earliest offset.

    With ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...)
    the Kafka source is used; otherwise the Parquet table ``table`` in the
    folder ``source``, with the Kafka record layout. The table may be one file,
    a folder of part files, or several of either if its name is a pattern.
    """
    if kafka:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for k, val in kafka.items():
            reader = reader.option(k, val)
        return reader.load()
    reader = spark.readStream.schema(SENSOR_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # written as a pattern, the path may also name a single file
    return reader.parquet(f"{source.rstrip('/')}/[{table[0]}]{table[1:]}" if table[0].isalnum() else f"{source}/{table}")


def to_table(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
             query_name: str | None = None):
    """Append a stream to a Parquet table with its own checkpoint; the file
    sink commits each micro-batch once, so a restart neither loses nor
    repeats rows. Runs until the source is drained (``availableNow``)."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return w.start()


def sink_readings(stream: DataFrame, reading_type: str, path: str, checkpoint: str):
    """Consumer: append ``(partition, offset, reading_ts, value)`` of one
    reading type to its table."""
    rows = readings(decode(stream), (reading_type,)).select(
        "partition", "offset", "reading_ts", "value")
    return to_table(rows, path, checkpoint)


def sink_malformed(stream: DataFrame, path: str, checkpoint: str):
    """Quarantine consumer for undecodable messages; the stream keeps going."""
    return to_table(malformed(decode(stream)), path, checkpoint)


def route_topics(stream: DataFrame, path: str | None, checkpoint: str, kafka: dict | None = None):
    """Router: forward messages to a sink partitioned by ``out_topic`` --
    a Parquet folder at ``path``, or with ``kafka`` producer options
    (``kafka.bootstrap.servers``, ...) the Kafka topic named in each row."""
    rows = routed(decode(stream))
    if not kafka:
        return to_table(rows, path, checkpoint, partition_by=["out_topic"])
    w = (rows.select(F.col("out_topic").alias("topic"), "value").writeStream.format("kafka")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    for k, v in kafka.items():
        w = w.option(k, v)
    return w.start()


# What streams that feed others write, and the column that parts it.
ROUTED = "partition int, offset long, value binary, out_topic string"
DECODED = "partition int, offset long, reading_ts timestamp_ntz, value double, payload string, reason string, output string"


def read_part(spark: SparkSession, path: str, schema: str, column: str, part: str) -> DataFrame:
    """One part of a table that another stream writes, as a stream of its own.

    The table's commit log says which files count, so nothing that a failed
    batch left behind is read, and only files of the ``part`` are opened.
    """
    return spark.readStream.schema(schema).parquet(path).where(F.col(column) == part).drop(column)


def run_sensor_pipeline(spark: SparkSession, source: str, target: str,
                        kafka: dict | None = None) -> dict[str, str]:
    """Whole sensor job: temperature and humidity readings tables and the
    malformed quarantine under ``target``. Returns the table paths.

    Messages are decoded once, into a table parted by where they belong. Each
    output has a consumer of its part with a checkpoint of its own.
    """
    known = F.col("message_type").isin(list(READING_TYPES))
    output = F.when(F.col("reason").isNotNull(), "malformed").when(known, F.col("message_type"))
    is_bad = F.col("reason").isNotNull()
    decoded = keep_rows(decode(read_messages(spark, source, kafka=kafka)), output.isNotNull(),
                        "partition", "offset", "reading_ts", F.col("reading_value").alias("value"),
                        F.when(is_bad, F.col("payload")).alias("payload"), "reason", output.alias("output"))
    to_table(decoded, f"{target}/decoded", f"{target}/_checkpoints/decoded", partition_by=["output"]).awaitTermination()
    paths = {name: f"{target}/{name}_readings" for name in READING_TYPES} | {"malformed": f"{target}/malformed_messages"}
    queries = []
    for name, path in paths.items():
        columns = ("payload", "reason") if name == "malformed" else ("reading_ts", "value")
        rows = read_part(spark, f"{target}/decoded", DECODED, "output", name).select("partition", "offset", *columns)
        queries.append(to_table(rows, path, f"{target}/_checkpoints/{name}"))
    for q in queries:
        q.awaitTermination()
    return paths


def sink_topic(topic: DataFrame, path: str, checkpoint: str):
    """Consumer of one routed topic: complete messages become readings,
    others are kept with the reason. Both go to one table, parted by
    ``outcome`` (stored or rejected), so that a message is parsed once."""
    decoded = decode(topic.withColumn("timestamp", F.lit(None).cast("timestamp_ntz")))
    good = F.col("reason").isNull()
    rows = keep_rows(decoded, F.lit(True), "partition", "offset", F.when(good, F.col("reading_ts")).alias("reading_ts"),
                     F.when(good, F.col("reading_value")).alias("value"), F.when(~good, F.col("payload")).alias("payload"),
                     "reason", F.when(good, "stored").otherwise("rejected").alias("outcome"))
    return to_table(rows, path, checkpoint, partition_by=["outcome"])


CONSUMED = "partition int, offset long, reading_ts timestamp_ntz, value double, payload string, reason string, outcome string"


def run_two_hops(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Route raw messages to a topic per reading type, consume each topic, and
    reconcile both hops: per topic that received messages, how many were
    ``routed``, ``stored`` and ``rejected``, and the span of stored readings.

    A consumer reads only its topic. Router and consumers keep their own
    checkpoints under ``target``, so each can be stopped and run again.
    """
    topics = f"{target}/topics"
    route_topics(read_messages(spark, source), topics, f"{target}/_checkpoints/router").awaitTermination()
    consumers, names = [], [f"topic_{t}" for t in READING_TYPES]
    for name in names:
        topic = read_part(spark, topics, ROUTED, "out_topic", name)
        consumers.append(sink_topic(topic, f"{target}/{name}", f"{target}/_checkpoints/{name}"))
    for q in consumers:
        q.awaitTermination()
    routed_rows = spark.read.schema(ROUTED).parquet(topics).groupBy(F.col("out_topic").alias("topic")).agg(
        F.count("*").alias("routed"))
    consumed = None
    for name in names:
        rows = spark.read.schema(CONSUMED).parquet(f"{target}/{name}").select(F.lit(name).alias("topic"), "outcome", "reading_ts")
        consumed = rows if consumed is None else consumed.unionByName(rows)
    hops = consumed.groupBy("topic").agg(
        F.count_if(F.col("outcome") == "stored").alias("stored"), F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.min("reading_ts").alias("first_reading"), F.max("reading_ts").alias("last_reading"))
    return routed_rows.join(hops, "topic", "left").select(
        "topic", "routed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stored", "rejected")), "first_reading", "last_reading")


def daily_reading_stats(decoded: DataFrame) -> DataFrame:
    """Per reading type and calendar day of the payload time: readings and
    the smallest, largest and mean value (re-sent copies count again, as
    they are stored)."""
    r = readings(decoded)
    return (r.groupBy("reading_type", F.to_date("reading_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))
