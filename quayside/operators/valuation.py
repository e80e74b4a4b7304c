"""Value account activity in US dollars at the quote in force when it happened.

The rate of an event comes from the latest quote at or before it, an as-of join:
events and quotes are put in one order of time per currency, and each event takes
the largest quote before it, as quotes compare by time first. Currencies are few
and busy, so their time is cut into blocks that different tasks handle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_payload import JsonField, decode_json_values
from quayside.functions.ordering import running_max_before
from quayside.operators.messages import decode_json_messages
from quayside.session import stored
from quayside.sources.tables import read_table

QUOTE_TOPIC = "fx.quotes"
QUOTE_FIELDS = (JsonField("pair", "string"), JsonField("seq", "integer", "bigint"), JsonField("bid", "number", "double"),
                JsonField("ask", "number", "double"), JsonField("firm", "boolean", "boolean"),
                JsonField("levels", "array", "array<struct<price:double,size:bigint>>", (
                    JsonField("item", "object", "struct<price:double,size:bigint>", (
                        JsonField("price", "number", "double"), JsonField("size", "integer", "bigint"))),)))
#: Length of a block of one currency's time.
BLOCK_SECONDS = 6 * 3600
HOME = "USD"


def utc_event_time(text: str | Column) -> Column:
    """Text like ``2025-03-01T08:30:00Z``, with up to six decimals of a second, as a timestamp; null for any other."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"), F.try_to_timestamp(c))


def usd_quotes(quotes: DataFrame) -> DataFrame:
    """``currency, at, quote`` for each good quote against the dollar; ``quote`` orders by time and ends with the rate."""
    good = decode_json_values(quotes.where(F.col("topic") == QUOTE_TOPIC), QUOTE_FIELDS).where("_good AND bid > 0 AND ask > 0")
    middle = (F.col("bid") + F.col("ask")) / 2
    sides = F.array(
        F.struct(F.regexp_extract("pair", rf"(?s)\A(.*)/{HOME}\z", 1).alias("currency"), F.col("pair").endswith(f"/{HOME}").alias("fits"), middle.alias("rate")),
        F.struct(F.regexp_extract("pair", rf"(?s)\A{HOME}/(.*)\z", 1).alias("currency"), F.col("pair").startswith(f"{HOME}/").alias("fits"), (1 / middle).alias("rate")),
    )
    return good.select("timestamp", "partition", "offset", F.inline(sides)).where("fits").select(
        "currency", F.col("timestamp").alias("at"), F.struct("timestamp", "partition", "offset", "rate").alias("quote")
    )


def activity_in_usd(messages: DataFrame, quotes: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per good activity message with an amount: its position, ``usd_rate`` and ``amount_usd``.

    Both are null where no quote was in force yet, or the event's time can't be read.
    """
    event = F.struct("partition", "offset", "id", "account", "currency", "amount")
    events = decode_json_messages(messages).where("_good AND amount IS NOT NULL").select(
        "currency", utc_event_time("occurred_at").alias("at"), event.alias("event")
    )
    rows = stored(events.unionByName(usd_quotes(quotes), allowMissingColumns=True), "usd_activity")  # read twice, decoded once
    priced = F.col("currency").isNotNull() & (F.col("currency") != HOME) & F.col("at").isNotNull()
    timed = running_max_before(
        rows.where(priced).withColumn("last", F.col("event").isNotNull()), ["currency"], ["at", "last"], "quote",
        block=F.floor(F.unix_seconds("at") / block_seconds), out_col="in_force",
    )
    home = F.when(F.col("currency") == HOME, F.lit(1.0))
    rated = timed.where("event IS NOT NULL").select("event", F.col("in_force.rate").alias("usd_rate")).unionByName(
        rows.where(F.col("event").isNotNull() & ~F.coalesce(priced, F.lit(False))).select("event", home.alias("usd_rate"))
    )
    return rated.select("event.*", "usd_rate", (F.col("event.amount") * F.col("usd_rate")).alias("amount_usd"))


def value_activity_in_usd_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_in_usd(read_table(spark, folder, "messages"), read_table(spark, folder, "quote_messages"))
