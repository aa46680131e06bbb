"""Validation, tagging and routing of raw point messages.

Every function takes a DataFrame with a string ``value`` column (the message
text) and works the same on a batch or a streaming DataFrame: each message is
validated on its own, with no state and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanvox.functions import rules as R
from scanvox.functions.messages import (
    nonfinite_number,
    field,
    is_number,
    number_of,
    parse_object,
    tag_body,
    tagged_text,
    with_message_fields,
)
from scanvox.operators.points import select_features
from scanvox.session import allow_repeated_json_keys

POINT_TOPIC = "lidar-stream"
METADATA_TOPIC = "lidar-metadata"
CLEAN_TOPIC = "lidar-clean"
DIRTY_TOPIC = "lidar-dirty"


def point_topic(df: DataFrame, topic: str = POINT_TOPIC) -> DataFrame:
    """Messages of the raw point topic only."""
    return df.filter(F.col("topic") == F.lit(topic))


#: Columns ``with_message_fields`` adds.
_READ_COLUMNS = ("_msg", "msg_x", "msg_y", "msg_z", "msg_intensity", "msg_intensity_present", "msg_class",
                 "msg_reason")


def validate_messages(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES, value: str = "value") -> DataFrame:
    """Add ``reason``: the cleaner's decision for each message, first failure winning."""
    read = with_message_fields(df, value, rules)
    return read.withColumn("reason", F.col("msg_reason")).drop(*_READ_COLUMNS)


def coerce_points(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES, value: str = "value") -> DataFrame:
    """Add the five validated fields read as numbers, and ``readable``.

    Absent intensity reads as 0 and absent class as -1; the class is
    truncated toward zero.  When any field cannot be read (or the value is no
    JSON object) ``readable`` is false and the five fields are null.  No range
    test is applied.
    """
    read = with_message_fields(df, value, rules)
    readable = ~F.col("msg_reason").isin(R.PARSE_ERROR, R.JSON_PARSE_ERROR)
    return read.withColumn("readable", readable).withColumns({
        "x": F.when(F.col("readable"), F.col("msg_x")),
        "y": F.when(F.col("readable"), F.col("msg_y")),
        "z": F.when(F.col("readable"), F.col("msg_z")),
        "intensity": F.when(F.col("readable"), F.col("msg_intensity")),
        "classification": F.when(F.col("readable"), F.col("msg_class")),
    }).drop(*_READ_COLUMNS)


def tag_records(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES, value: str = "value") -> DataFrame:
    """Add ``clean_result``, ``clean_reason`` and the ``tagged`` JSON text.

    ``tagged`` is the input object with ``_clean_result`` and
    ``_clean_reason`` added (unreadable input gives just the two tags).
    """
    read = with_message_fields(df, value, rules)
    out = read.withColumn("clean_reason", F.col("msg_reason")).withColumn(
        "clean_result", R.clean_result(F.col("clean_reason"))
    )
    out = out.withColumn("_body", tag_body(F.col("_msg")))
    out = out.withColumn(
        "tagged", tagged_text(F.col("_body"), F.col("clean_result"), F.col("clean_reason"), F.col(value))
    )
    return out.drop("_body", *_READ_COLUMNS)


def clean_records(tagged: DataFrame) -> DataFrame:
    """The clean branch of tagged messages."""
    return tagged.filter(F.col("clean_result") == F.lit(R.CLEAN))


def dirty_records(tagged: DataFrame) -> DataFrame:
    """The dirty branch of tagged messages, unreadable ones included."""
    return tagged.filter(F.col("clean_result") == F.lit(R.DIRTY))


def quarantine_malformed(tagged: DataFrame) -> DataFrame:
    """Messages that are not readable JSON objects, kept with their raw text."""
    return tagged.filter(F.col("clean_reason") == F.lit(R.JSON_PARSE_ERROR))


def message_features(df: DataFrame, rules: R.Rules = R.DEFAULT_RULES, value: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The feature table of the valid messages.

    Coordinates are the values the cleaner read; intensity is the read value
    when the key is present and null when absent; the colour channels are
    the message's numbers (null when absent or not numeric).
    """
    read = with_message_fields(df, value, rules).filter(F.col("msg_reason") == F.lit(R.VALID))
    points = read.select(
        *keep,
        F.col("msg_x").alias("x"),
        F.col("msg_y").alias("y"),
        F.col("msg_z").alias("z"),
        F.when(F.col("msg_intensity_present"), F.col("msg_intensity")).alias("intensity"),
        *[number_of(F.col("_msg"), c).try_cast("bigint").alias(c) for c in ("red", "green", "blue")],
    )
    return select_features(points, keep=keep)


def decode_metadata(df: DataFrame, value: str = "value") -> DataFrame:
    """Lookup rows carried on the metadata topic, decoded back into fields.

    ``kind`` is ``class`` for an object with ``class_id``, ``color`` for one
    with ``r``, ``g``, ``b`` and ``position``, else ``other``.  Values that
    are not one JSON object give no row.
    """
    allow_repeated_json_keys(df.sparkSession)
    v = parse_object(F.col(value))
    has = {k: field(v, k).isNotNull() for k in ("class_id", "r", "g", "b", "position")}
    kind = (
        F.when(has["class_id"], F.lit("class"))
        .when(has["r"] & has["g"] & has["b"] & has["position"], F.lit("color"))
        .otherwise(F.lit("other"))
    )

    def number(k: str) -> F.Column:
        f = field(v, k)
        return F.when(is_number(f), F.try_variant_get(f, "$", "double"))

    cid = number("class_id")
    is_class = kind == F.lit("class")
    is_color = kind == F.lit("color")
    return df.withColumn("_v", v).filter(F.col("_v").isNotNull()).select(
        *[c for c in df.columns if c != value],
        kind.alias("kind"),
        F.when(is_class & (cid == F.floor(cid)), cid.try_cast("bigint")).alias("class_id"),
        F.when(is_class, F.try_variant_get(field(v, "class_name"), "$", "string")).alias("class_name"),
        *[F.when(is_color, number(c).try_cast("bigint")).alias(c) for c in ("r", "g", "b")],
        F.when(is_color, F.coalesce(number("position"), nonfinite_number(field(v, "position")))).alias("position"),
    )


def arrival_delays(df: DataFrame, width: int = 100_000) -> DataFrame:
    """Add ``delay``: seconds that each record lies behind the latest one at or before it in its topic partition.

    The running maximum is taken inside ranges of ``width`` offsets and
    carried over from one range to the next, so that a partition is shared
    among tasks.
    """
    own = df.withColumn("_range", F.floor(F.col("offset") / width))
    ranges = own.groupBy("partition", "_range").agg(F.max("timestamp").alias("_latest"))
    before = Window.partitionBy("partition").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("partition", "_range", F.max("_latest").over(before).alias("_carried"))
    within = Window.partitionBy("partition", "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.greatest(F.max("timestamp").over(within), F.col("_carried"))
    micros = F.unix_micros(latest) - F.unix_micros("timestamp")
    return own.join(carried, ["partition", "_range"]).withColumn("delay", micros / 1e6).drop("_range", "_carried")


def hourly_health(df: DataFrame, late_after: float = 60.0) -> DataFrame:
    """Messages per UTC hour: all, clean, dirty, late, and the longest delay.

    ``df`` has raw messages; rows with the same partition and offset count once.
    """
    once = df.dropDuplicates(["partition", "offset"])
    checked = arrival_delays(validate_messages(once).select("partition", "offset", "timestamp", "reason"))
    seconds = F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3600
    clean = F.col("reason") == F.lit(R.VALID)
    return checked.groupBy(F.timestamp_seconds(seconds).alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(clean).alias("clean"), F.count_if(~clean).alias("dirty"),
        F.count_if(F.col("delay") > late_after).alias("late"), F.max("delay").alias("max_delay_seconds"))
