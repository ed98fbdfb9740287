"""The core operator: exact OHLC candles per symbol and midnight-anchored bucket.

A trade counts when its moment is not NULL, its calendar day is in the date
range and its clock time cut to the minute is in the daily session.  Open and
close follow the order key (moment, id_deal NULL first, price NULL first);
price is the final tie-break so that even full ties are deterministic, and
repeated rows cannot change any value.

The plan is one filter and one aggregate: open and close are ``min`` and
``max`` of a struct order key instead of a sorted window, so Spark computes a
partial candle per task and only partial candles cross the shuffle.  A hot
symbol is spread over its buckets, and within a bucket the partial aggregate
has already collapsed every task's rows to one, so skew does not reach the
final stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.spec import CandleSpec
from candlewick.functions.timeops import candle_start, in_date_range, in_session

PRICE_TYPE = "decimal(15,4)"
CANDLE_COLUMNS = ["symbol", "moment", "open", "high", "low", "close"]


def as_trades(df: DataFrame, symbol: str | Column = "symbol", moment: str | Column = "moment",
              id_deal: str | Column = "id_deal", price: str | Column = "price_deal",
              trim: bool = False) -> DataFrame:
    """Adapt any table to the four trade columns a candle needs.

    ``price`` is cast to ``decimal(15,4)`` (doubles round half up), the id to
    ``bigint`` and the moment to ``timestamp_ntz``.  With ``trim`` the symbol
    loses surrounding spaces before grouping, so padded spellings merge.
    """
    def c(x: str | Column) -> Column:
        return F.col(x) if isinstance(x, str) else x

    sym = c(symbol).cast("string")
    return df.select(
        (F.trim(sym) if trim else sym).alias("symbol"),
        c(moment).cast("timestamp_ntz").alias("moment"),
        c(id_deal).cast("bigint").alias("id_deal"),
        c(price).cast(PRICE_TYPE).alias("price_deal"),
    )


def counting(spec: CandleSpec, moment: str | Column = "moment") -> Column:
    """The counting predicate of a spec: non-NULL moment in dates and session."""
    m = F.col(moment) if isinstance(moment, str) else moment
    return in_date_range(m, spec.date_from, spec.date_to) & in_session(m, spec.minute_from, spec.minute_to)


def counted_trades(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """Trades inside the spec's date range and session, every column unchanged."""
    return trades.filter(counting(spec))


def with_bucket(trades: DataFrame, width_ms: int | Column, name: str = "bucket") -> DataFrame:
    """Add the start of each trade's candle bucket."""
    return trades.withColumn(name, candle_start(F.col("moment"), width_ms))


def order_key(moment: str = "moment", id_deal: str = "id_deal", price: str = "price_deal") -> Column:
    """The struct that orders trades inside a candle.

    Struct comparison is field by field with NULL below any value, which is
    exactly "id NULL first, price NULL first".
    """
    return F.struct(F.col(moment).alias("m"), F.col(id_deal).alias("i"), F.col(price).alias("p"))


def partial_candle_aggs(price: str = "price_deal") -> list[Column]:
    """Aggregates of a mergeable candle state: first and last key, high, low.

    The state keeps the order keys of its open and close, so states of the
    same candle computed from different trades merge exactly with
    ``merge_candle_aggs`` (the basis of rollups and incremental updates).
    The order key is built from the trade's own ``moment``, so the bucket
    must live in another column while these run.
    """
    key = order_key(price=price)
    return [
        F.min(key).alias("first_key"),
        F.max(F.col(price)).alias("high"),
        F.min(F.col(price)).alias("low"),
        F.max(key).alias("last_key"),
    ]


def merge_candle_aggs() -> list[Column]:
    """Aggregates that merge candle states of one key into one state."""
    return [
        F.min("first_key").alias("first_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last_key").alias("last_key"),
    ]


def finish_candles(states: DataFrame, keys: list[str]) -> DataFrame:
    """Turn candle states into ``keys + open, high, low, close``."""
    return states.select(
        *keys,
        F.col("first_key.p").alias("open"),
        "high", "low",
        F.col("last_key.p").alias("close"),
    )


def candle_states(trades: DataFrame, spec: CandleSpec, extra_keys: list[str] | None = None) -> DataFrame:
    """Mergeable candle states of the counted trades, keyed by symbol and moment."""
    extra = extra_keys or []
    return (
        counted_trades(trades.select(*extra, "symbol", "moment", "id_deal", "price_deal"), spec)
        .withColumn("bucket", candle_start(F.col("moment"), spec.width_ms))
        .groupBy(*extra, "symbol", "bucket")
        .agg(*partial_candle_aggs())
        .withColumnRenamed("bucket", "moment")
    )


def candles(trades: DataFrame, spec: CandleSpec) -> DataFrame:
    """OHLC candles: one row per (symbol, bucket start) with a counted trade.

    ``symbol`` is kept exactly as given (spaces and case; NULL is its own
    group) and ``moment`` is the bucket start.  Prices are exact decimals;
    high and low ignore NULL prices, while open and close are the prices of
    the first and last trade and may be NULL.
    """
    return finish_candles(candle_states(trades, spec), ["symbol", "moment"])


def trade_buckets(trades: DataFrame, width_ms: int) -> DataFrame:
    """Every trade with a moment, labelled with millis since midnight and bucket."""
    from candlewick.functions.timeops import millis_of_day

    return trades.filter(F.col("moment").isNotNull()).select(
        "symbol", "moment", "id_deal",
        millis_of_day(F.col("moment")).alias("millis_of_day"),
        candle_start(F.col("moment"), width_ms).alias("bucket"),
    )
