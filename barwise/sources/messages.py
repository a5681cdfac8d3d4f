"""The signal system's JSON message log: decoding into typed tables, encoding.

Each message has a channel and one JSON object as payload. Decoding keeps
each ``msg_id`` once, checks that the payload is a JSON object, reads every
field as text first (payloads carry numbers, numeric text and the text
``None``) and then casts, applying the consumers' defaults. Messages that are
not JSON objects, or whose channel is unknown, go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barwise.sources.history import parse_ts

# Fields of each channel's payload, in the order the typed tables show them.
CHANNEL_FIELDS = {
    "market": ["ts", "symbol", "close", "adx", "rsi", "atr_rel", "open", "high", "low", "tick_volume"],
    "pulse": ["ts", "close", "regime_id", "confidence"],
    "noise": ["ts", "noise_level", "is_stable", "action_potential"],
    "votes": ["ts", "expert_id", "vote", "confidence", "meta"],
    "state": ["ts", "regime_id", "close", "consensus"],
    "decisions": ["ts", "action", "entry_price", "regime_id", "consensus", "reason"],
    "status": ["ts", "open_orders", "floating_pnl", "daily_pnl", "total_pnl"],
    "results": [
        "ts", "win", "regime_id", "pnl", "reason", "ticket", "action", "price",
        "volume", "status", "sent_at",
    ],
}

CHANNELS = list(CHANNEL_FIELDS)

_ALL_FIELDS = sorted({f for fields in CHANNEL_FIELDS.values() for f in fields})
_PAYLOAD_SCHEMA = StructType([StructField(f, StringType(), True) for f in _ALL_FIELDS])


def number_field(field: str) -> Column:
    return F.col(f"p.{field}").try_cast("double")


def integer_field(field: str) -> Column:
    """An integral number (or numeric text); null for fractions and text."""
    d = F.col(f"p.{field}").try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def flag_field(field: str) -> Column:
    return F.lower(F.col(f"p.{field}")).try_cast("boolean")


def text_field(field: str) -> Column:
    return F.col(f"p.{field}")


def result_shape() -> Column:
    """What a result reports: a ledger close, a gateway fill or close, or something else."""
    status = text_field("status")
    closed = status.isNull() & number_field("pnl").isNotNull() & text_field("reason").isNotNull()
    return (
        F.when(closed, F.lit("ledger_close"))
        .when(status == "executed", F.lit("fill"))
        .when(status.isin("closed", "error_close"), F.lit("gateway_close"))
        .otherwise(F.lit("other"))
    )


def unique_messages(log: DataFrame) -> DataFrame:
    """Each ``msg_id`` once (the logger may write a message twice)."""
    return log.dropDuplicates(["msg_id"])


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing after it.

    As the only element of an array, the object may be followed by nothing but a
    bracket of its own. If the text has one, a second element shows whether that
    bracket closes the array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    open_ended = ~F.contains(text, F.lit("]")) | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & open_ended, F.lit(False))


def parsed_messages(log: DataFrame) -> DataFrame:
    """Unique messages with their payload (see ``with_payload``)."""
    return with_payload(unique_messages(log))


def with_payload(log: DataFrame) -> DataFrame:
    """Messages with ``valid`` (payload is a JSON object) and ``p``, the
    payload's fields as text."""
    return log.select(
        "msg_id",
        "channel",
        "symbol",
        "received_at",
        "payload",
        is_json_object(F.col("payload")).alias("valid"),
        F.from_json(F.col("payload"), _PAYLOAD_SCHEMA).alias("p"),
    )


def quarantine(log: DataFrame) -> DataFrame:
    """Messages that are not JSON objects or have an unknown channel."""
    parsed = parsed_messages(log)
    return parsed.filter(~F.col("valid") | ~F.col("channel").isin(CHANNELS)).select(
        "msg_id",
        "channel",
        "symbol",
        "received_at",
        "payload",
        F.when(~F.col("valid"), F.lit("invalid_json")).otherwise(F.lit("unknown_channel")).alias("reason"),
    )


def channel(log: DataFrame, name: str, parsed: DataFrame | None = None) -> DataFrame:
    """The typed table of one channel, with the consumers' defaults.

    Common columns: ``msg_id, symbol, received_at, ts`` (payload ts parsed as
    UTC, null if absent or unparsable). Defaults: close, adx, atr_rel and
    prices 0; rsi 50; is_stable true; vote 0 and confidence 0.0.
    """
    src = parsed if parsed is not None else parsed_messages(log)
    rows = src.filter(F.col("valid") & (F.col("channel") == F.lit(name)))
    common = [
        F.col("msg_id").cast("long").alias("msg_id"),
        F.col("symbol"),
        parse_ts(text_field("ts")).alias("ts"),
        text_field("ts").alias("ts_text"),
        F.col("received_at"),
    ]
    if name == "market":
        cols = [
            F.coalesce(number_field("close"), F.lit(0.0)).alias("close"),
            F.coalesce(number_field("adx"), F.lit(0.0)).alias("adx"),
            F.coalesce(number_field("rsi"), F.lit(50.0)).alias("rsi"),
            F.coalesce(number_field("atr_rel"), F.lit(0.0)).alias("atr_rel"),
            number_field("close").isNotNull().alias("has_close"),
        ]
    elif name == "pulse":
        cols = [
            F.coalesce(number_field("close"), F.lit(0.0)).alias("close"),
            integer_field("regime_id").alias("regime_id"),
            F.coalesce(number_field("confidence"), F.lit(0.0)).alias("confidence"),
        ]
    elif name == "noise":
        cols = [
            number_field("noise_level").alias("noise_level"),
            F.coalesce(flag_field("is_stable"), F.lit(True)).alias("is_stable"),
            number_field("action_potential").alias("action_potential"),
        ]
    elif name == "votes":
        cols = [
            text_field("expert_id").alias("expert_id"),
            F.coalesce(integer_field("vote"), F.lit(0)).alias("vote"),
            F.coalesce(number_field("confidence"), F.lit(0.0)).alias("confidence"),
            text_field("meta").alias("meta"),
        ]
    elif name == "state":
        cols = [
            integer_field("regime_id").alias("regime_id"),
            F.coalesce(number_field("close"), F.lit(0.0)).alias("close"),
            number_field("consensus").alias("consensus"),
        ]
    elif name == "decisions":
        cols = [
            text_field("action").alias("action"),
            number_field("entry_price").alias("entry_price"),
            integer_field("regime_id").alias("regime_id"),
            number_field("consensus").alias("consensus"),
            text_field("consensus").alias("consensus_text"),
            text_field("reason").alias("reason"),
        ]
    elif name == "status":
        cols = [
            integer_field("open_orders").alias("open_orders"),
            number_field("floating_pnl").alias("floating_pnl"),
            number_field("daily_pnl").alias("daily_pnl"),
            number_field("total_pnl").alias("total_pnl"),
        ]
    elif name == "results":
        cols = [
            result_shape().alias("shape"),
            flag_field("win").alias("win"),
            integer_field("regime_id").alias("regime_id"),
            number_field("pnl").alias("pnl"),
            text_field("reason").alias("reason"),
            F.col("p.ticket").try_cast("long").alias("ticket"),
            text_field("action").alias("action"),
            number_field("price").alias("price"),
            number_field("volume").alias("volume"),
            text_field("status").alias("status"),
            number_field("sent_at").alias("sent_at"),
        ]
    else:
        raise ValueError(f"unknown channel {name!r}")
    return rows.select(*common, *cols)


def ledger_closes(log: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Ledger close results: a numeric pnl and a reason, no status field."""
    return channel(log, "results", parsed).filter(F.col("shape") == "ledger_close")


def encode(records: DataFrame, channel_name: str, fields: list[str]) -> DataFrame:
    """``(channel, symbol, payload)``: each row's ``fields`` as one JSON object."""
    return records.select(
        F.lit(channel_name).alias("channel"),
        F.col("symbol"),
        F.to_json(F.struct(*[F.col(f) for f in fields])).alias("payload"),
    )
