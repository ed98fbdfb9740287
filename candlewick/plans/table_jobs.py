"""Jobs over a folder of tables, one Parquet file per table.

Each function takes a session and the folder (``<dir>/deals.parquet``,
``<dir>/deal_lines.parquet`` and so on) and returns the job's result as a
DataFrame.  Jobs that write files write them to a fresh folder under the
cluster's shared checkpoint folder and return what they read back.

Unless a job says otherwise, candles use the standard parameters: five-minute
buckets, trading days 2023-01-01 up to 2024-01-01, session 10:00 to 18:00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import formatting, timeops
from candlewick.functions.spec import CandleSpec
from candlewick.functions.timeops import in_date_range, in_session
from candlewick.operators import checks, correlations, deliveries, multi, rollup, sequences, signals, specs, spreads, windows
from candlewick.operators.candles import as_trades, candles, counted_trades, trade_buckets as _buckets
from candlewick.plans import job
from candlewick.plans.storage import new_folder
from candlewick.sources import candle_lines, export, sinks, symbol_files, trade_lines

MAIN = CandleSpec.of(300_000, "20230101", "20240101", "1000", "1800")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deals")


def _with(spec: CandleSpec, **kw) -> CandleSpec:
    import dataclasses

    return dataclasses.replace(spec, **kw)


# -- the core operator and its parameter variants ---------------------------------

def ohlc_candles(spark: SparkSession, tables_dir: str, spec: CandleSpec = MAIN) -> DataFrame:
    """Exact candles per symbol and midnight-anchored bucket over the deals."""
    return candles(deals(spark, tables_dir), spec)


def candles_odd_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-minute candles: buckets count from midnight (09:55, 10:02, ...)."""
    return ohlc_candles(spark, tables_dir, _with(MAIN, width_ms=420_000))


def candles_two_day_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-day width: buckets restart each midnight, so one candle per day."""
    return ohlc_candles(spark, tables_dir, _with(MAIN, width_ms=172_800_000))


def candles_one_ms_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-millisecond candles: only the id orders simultaneous deals."""
    return ohlc_candles(spark, tables_dir, _with(MAIN, width_ms=1))


def candles_evening_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute candles of the evening session, 19:05 up to 23:50."""
    return ohlc_candles(spark, tables_dir, _with(MAIN, time_from="1905", time_to="2350"))


def candles_full_day_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles over 00:00 up to 23:59, the widest session allowed."""
    return ohlc_candles(spark, tables_dir, _with(MAIN, width_ms=3_600_000, time_from="0000", time_to="2359"))


def candles_trimmed_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles after trimming symbols on entry, merging padded spellings."""
    return candles(as_trades(deals(spark, tables_dir), trim=True), MAIN)


def candles_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles over the trade table and the delivered CSV lines together.

    The lines are first loaded into a typed trade table in the shared
    folder, so the candle scan reads typed columns with pushed-down filters
    instead of re-parsing text wherever a filter uses a parsed value.
    """
    d = as_trades(deals(spark, tables_dir))
    typed = trade_lines.materialize(trade_lines.ingest_trades(lines(spark, tables_dir)),
                                    new_folder(spark, "trades"))
    return candles(d.unionByName(as_trades(typed)), MAIN)


def multi_width_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute, five-minute, hourly and daily candles from one pass."""
    return multi.multi_width_candles(deals(spark, tables_dir), [60_000, 300_000, 3_600_000, 86_400_000],
                                     MAIN.date_from, MAIN.date_to, MAIN.time_from, MAIN.time_to)


def candles_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles of every valid configuration of the spec table, one scan."""
    return specs.candles_by_spec(deals(spark, tables_dir), table(spark, tables_dir, "candle_specs"))


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configuration resolved and judged valid or not."""
    return specs.spec_validation(table(spark, tables_dir, "candle_specs"))


# -- steps of the operator ----------------------------------------------------------

def session_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals inside the date range and daily session, all columns unchanged."""
    return counted_trades(deals(spark, tables_dir), MAIN)


def trade_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal with a moment, with millis since midnight and its 7-minute bucket."""
    return _buckets(deals(spark, tables_dir), 420_000)


def trade_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted deal with its candle's open."""
    return windows.with_open(deals(spark, tables_dir), MAIN)


def trade_close_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted deal with its candle's close so far."""
    return windows.with_close(deals(spark, tables_dir), MAIN, running=True)


def trade_close_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted deal with its candle's final close."""
    return windows.with_close(deals(spark, tables_dir), MAIN, running=False)


def distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed symbols that get a candle file."""
    return checks.distinct_symbols(ohlc_candles(spark, tables_dir))


def trimmed_symbol_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output files that mix raw spellings of one trimmed symbol."""
    return checks.trimmed_symbol_collisions(ohlc_candles(spark, tables_dir))


def duplicate_deal_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal ids on several rows, plain repeats told from conflicting prints."""
    return checks.duplicate_deal_ids(deals(spark, tables_dir))


def candle_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles whose prices contradict each other."""
    return checks.candle_sanity_violations(table(spark, tables_dir, "stored_candles"))


def candles_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles resampled into daily candles."""
    return rollup.daily_rollup(table(spark, tables_dir, "stored_candles"))


# -- single steps of the candle computation, each over the whole deals table --------

def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose calendar day is in the standard date range, all columns."""
    return deals(spark, tables_dir).filter(in_date_range(F.col("moment"), MAIN.date_from, MAIN.date_to))


def filter_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals whose clock time cut to the minute is in the standard session, any day."""
    return deals(spark, tables_dir).filter(in_session(F.col("moment"), MAIN.minute_from, MAIN.minute_to))


def millis_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal with a moment and its milliseconds since its own midnight."""
    return (deals(spark, tables_dir).filter(F.col("moment").isNotNull())
            .select("symbol", "moment", "id_deal", timeops.millis_of_day(F.col("moment")).alias("millis_of_day")))


def candle_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deal with a moment and the start of its five-minute bucket."""
    return (deals(spark, tables_dir).filter(F.col("moment").isNotNull())
            .select("symbol", "moment", "id_deal", timeops.candle_start(F.col("moment"), MAIN.width_ms).alias("bucket")))


def project_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared event table adapted to the four trade columns."""
    return as_trades(table(spark, tables_dir, "events"), "event_type", "ts", "event_id", "value")


def candle_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest price of each candle."""
    return ohlc_candles(spark, tables_dir).select("symbol", "moment", "high", "low")


def candle_open_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing price of each candle."""
    return ohlc_candles(spark, tables_dir).select("symbol", "moment", "open", "close")


def trim_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle's raw symbol next to the trimmed one its file is named by."""
    c = ohlc_candles(spark, tables_dir)
    return c.select(F.col("symbol").alias("raw_symbol"), formatting.trim_symbol("symbol").alias("symbol"), "moment")


def format_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle's start next to its 17-digit text form."""
    c = ohlc_candles(spark, tables_dir)
    return c.select("symbol", "moment", formatting.format_moment("moment").alias("moment_text"))


def round_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle with its four prices rounded to one decimal, halves away from zero."""
    c = ohlc_candles(spark, tables_dir)
    return c.select("symbol", "moment", *[formatting.round_price(p).alias(p) for p in sinks.PRICES])


# -- the file job -------------------------------------------------------------------

def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_candle_files(spark, out_dir)


def write_deal_candles(spark: SparkSession, tables_dir: str, out_dir: str, sort: bool = False,
                       clean: bool = False, spec: CandleSpec = MAIN) -> None:
    """Run the candle job over the deals table into ``out_dir``."""
    job.run(deals(spark, tables_dir), out_dir, spec, sort=sort, clean=clean)


def candle_files_from_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job over the deals table; the candle files' lines read back."""
    out = new_folder(spark, "candles")
    write_deal_candles(spark, tables_dir, out)
    return _written(spark, out)


def candle_files_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job with sorting; each line read back with its position in its file."""
    out = new_folder(spark, "candles-sorted")
    write_deal_candles(spark, tables_dir, out, sort=True)
    lines = trade_lines.read_text_lines(spark, out)
    return lines.select(*sinks.parse_written_line(), F.col("line_no").cast("bigint").alias("position")).select(
        "symbol", "position", "moment", *sinks.PRICES)


def candles_for_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written candles of the most traded symbol: that symbol's file."""
    d = deals(spark, tables_dir)
    top = checks.most_traded_symbol(d)
    out = new_folder(spark, "candles-top")
    job.run(checks.for_symbol(d, top), out, MAIN)
    return checks.for_symbol(_written(spark, out), top)


def hourly_candles_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles over the shared event table recast as trades, written and read back."""
    ev = as_trades(table(spark, tables_dir, "events"), "event_type", "ts", "event_id", "value")
    out = new_folder(spark, "candles-events")
    job.run(ev, out, CandleSpec.of(3_600_000, "20240105", "20240125", "1000", "1800"))
    return _written(spark, out)


def daily_candles_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candles over the shared order table recast as trades, written and read back."""
    o = as_trades(table(spark, tables_dir, "orders"), "o_orderpriority", "o_orderdate", "o_orderkey",
                  "o_totalprice")
    out = new_folder(spark, "candles-orders")
    job.run(o, out, CandleSpec.of(86_400_000, "19000101", "20200101", "0000", "2359"))
    return _written(spark, out)


# -- trade CSV ----------------------------------------------------------------------

def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "deal_lines")


def parse_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MOMENT field of every data line and its decoded timestamp."""
    from candlewick.functions.parsing import empty_to_null, parse_moment as decode

    d = trade_lines.data_lines(lines(spark, tables_dir))
    text = empty_to_null(F.get(F.col("fields"), 2))
    return d.select("file_name", "line_no", text.alias("moment_text"), decode(text).alias("moment"))


def trades_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered lines into a typed trade table and a quarantine; read the table back."""
    root = new_folder(spark, "ingest")
    ingest_to(lines(spark, tables_dir), f"{root}/trades", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/trades")


def ingest_to(raw_lines: DataFrame, trades_path: str, quarantine_path: str) -> None:
    """Write the typed trades and the quarantined lines as two Parquet tables.

    Each write scans the lines on its own, so nothing is cached and either can be retried.
    """
    trade_lines.ingest_trades(raw_lines).write.mode("overwrite").parquet(trades_path)
    trade_lines.quarantine(raw_lines).write.mode("overwrite").parquet(quarantine_path)


def trade_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that cannot make a usable trade, with the reason."""
    return trade_lines.quarantine(lines(spark, tables_dir))


def late_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades delivered in a file dated after their own day."""
    return trade_lines.late_trades(trade_lines.ingest_trades(lines(spark, tables_dir)))


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, trades kept and set aside, late trades, time span."""
    return trade_lines.file_audit(lines(spark, tables_dir))


def trades_to_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the deals as trade CSV files; their data lines read back."""
    out = new_folder(spark, "trade-csv")
    export.write_trade_csv(deals(spark, tables_dir), out)
    return trade_lines.read_text_lines(spark, out).filter(F.col("line_no") > 1).select("line")


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_lines.parse_lines(lines(spark, tables_dir), "landed_at")


def trade_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each deal once, in its latest delivered version, and unusable lines to a quarantine; read the history back."""
    root = new_folder(spark, "history")
    usable = _delivered(spark, tables_dir).where("reason is null").drop("reason", "line")
    deliveries.trade_history(usable).write.parquet(f"{root}/trades")
    trade_quarantine(spark, tables_dir).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/trades")


def candles_with_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles with volume, turnover and average price; each delivered deal counts once."""
    return deliveries.candles_with_volume(trade_history_merge(spark, tables_dir), MAIN)


def candle_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles that late deliveries changed after their day, with the prices before and after."""
    return deliveries.candle_restatements(_delivered(spark, tables_dir), MAIN)


def candle_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all versions that candles have had as files landed; read it back."""
    out = new_folder(spark, "candle-versions")
    deliveries.candle_versions(_delivered(spark, tables_dir), MAIN).write.parquet(out)
    return spark.read.parquet(out)


def volume_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of 1000 traded units over the merged trade history."""
    return sequences.volume_bars(trade_history_merge(spark, tables_dir), 1000)


def trade_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of trading between silences of more than a minute over the merged trade history."""
    return sequences.trade_bursts(trade_history_merge(spark, tables_dir), 60)


def rolling_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal with the highest and lowest price of its symbol in the last 30 minutes."""
    return spreads.with_price_range(deals(spark, tables_dir), 30)


def candle_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the prices in each candle over the merged trade history."""
    return spreads.candle_quartiles(trade_history_merge(spark, tables_dir), MAIN)


def deals_asof_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal beside the last earlier price of its symbol in the merged trade history."""
    return sequences.with_last_price(deals(spark, tables_dir), trade_history_merge(spark, tables_dir))


def price_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tops and bottoms in the candles of trimmed symbols."""
    return signals.price_patterns(candles_trimmed_symbols(spark, tables_dir))


def breakout_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings of a 20-candle breakout rule over the candles of trimmed symbols."""
    return signals.breakout_holdings(candles_trimmed_symbols(spark, tables_dir))


def symbol_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the daily closes of every pair of trimmed symbols move together."""
    trades = as_trades(deals(spark, tables_dir), trim=True)
    return correlations.symbol_correlations(candles(trades, _with(MAIN, width_ms=86_400_000)))


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session times of each trading day at which a symbol has no candle."""
    return deliveries.candle_gaps(ohlc_candles(spark, tables_dir).select("symbol", "moment").checkpoint(), MAIN)


def symbol_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the candles of both deal tables to ``<symbol>.csv`` files; each symbol with its file's name."""
    trades = as_trades(deals(spark, tables_dir)).union(as_trades(table(spark, tables_dir, "venue_deals")))
    found = sinks.format_candles(candles(trades, MAIN)).checkpoint()
    symbol_files.write_symbol_files(found, new_folder(spark, "candles-named"))
    return checks.distinct_symbols(found).select("symbol", symbol_files.file_name("symbol").alias("file_name"))


# -- candle files read back ---------------------------------------------------------

def candle_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "candle_lines")


def candle_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle file lines as typed candle rows."""
    return candle_lines.parse_candle_lines(candle_lines_table(spark, tables_dir))


def candle_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles missing, extra or changed between expected and actual sets."""
    return candle_lines.candle_diff(candle_lines_table(spark, tables_dir))


def golden_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each produced candle file compared with its golden file."""
    return candle_lines.golden_file_check(candle_lines_table(spark, tables_dir))


def golden_run_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail of each test run, failing on missing files."""
    return candle_lines.golden_run_verdict(candle_lines_table(spark, tables_dir))

