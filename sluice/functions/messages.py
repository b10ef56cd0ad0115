"""JSON encoding and decoding of play-event messages.

A play event is a JSON object with ``song_id``, ``timestamp`` (epoch
seconds), ``region`` and ``action``.  Decoding is lenient: a message that
is not a JSON object gives all fields NULL, and a field of the wrong JSON
type (such as a timestamp sent as text) is NULL while the other fields keep
their values.  ``song_id`` is read as text, so a JSON number gives its
digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from sluice.functions.parsing import epoch_seconds_to_timestamp, json_object, worked_out

DECODED_COLUMNS = ("kafka_partition", "msg_offset", "song_id", "event_seconds",
                   "region", "action", "event_time")


EVENT_FIELDS = StructType([StructField(n, VariantType(), True) for n in ("song_id", "timestamp", "region", "action")])
NUMBER = ("BIGINT", "DECIMAL", "DOUBLE")
# The text of a number that is not a plain integer, as the message writes it.
SONG_NUMBER_PATTERN = r'"song_id"\s*:\s*(-?\d[-+.\deE]*)'


def event_fields(event: Column, text: Column) -> Column:
    """The play-event struct of a message, given its parsed JSON object and its text."""

    def field(name: str, target: str, *json_types: str) -> Column:
        """The field if it has one of the JSON types, else NULL."""
        kind = F.substring_index(F.schema_of_variant(event[name]), "(", 1)
        return F.when(kind.isin(*json_types), F.try_variant_get(event[name], "$", target)).alias(name)

    song = field("song_id", "string", "STRING", *NUMBER)
    written = F.try_element_at(F.regexp_extract_all(text, F.lit(SONG_NUMBER_PATTERN), F.lit(1)), F.lit(-1))
    fraction = song.rlike(r"^-?\d+[.eE]") & (written.try_cast("double") == song.try_cast("double"))
    return F.struct(F.when(fraction, written).otherwise(song).alias("song_id"), field("timestamp", "double", *NUMBER),
                    field("region", "string", "STRING"), field("action", "string", "STRING"))


def decode_play_messages(messages: DataFrame, value_col: str = "msg_value",
                         keep: tuple[str, ...] = ("kafka_partition", "msg_offset")) -> DataFrame:
    """One typed event row per message, batch or stream.

    Output: the ``keep`` columns, song_id, event_seconds, region, action and
    event_time.  Malformed messages stay as rows with missing fields.
    """
    text = F.col(value_col).cast("string")
    parsed = messages.select(*keep, text.alias("__text"), worked_out(json_object(text, EVENT_FIELDS)).alias("__json"))
    parsed = parsed.select(*keep, worked_out(event_fields(F.col("__json"), F.col("__text"))).alias("__event"))
    return parsed.select(
        *keep,
        F.col("__event.song_id").alias("song_id"),
        F.col("__event.timestamp").alias("event_seconds"),
        F.col("__event.region").alias("region"),
        F.col("__event.action").alias("action"),
    ).withColumn("event_time", epoch_seconds_to_timestamp("event_seconds"))


def encode_play_event(song_id: Column | str = "song_id", timestamp: Column | str = "event_seconds",
                      region: Column | str = "region", action: Column | str = "action") -> Column:
    """UTF-8 JSON bytes of one event; missing fields are written as JSON null."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    payload = F.struct(
        col(song_id).cast("string").alias("song_id"),
        col(timestamp).cast("double").alias("timestamp"),
        col(region).cast("string").alias("region"),
        col(action).cast("string").alias("action"),
    )
    return F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8")
