"""The candle job: trades in, one candle file per trimmed symbol out.

``run`` is the whole job over a trade DataFrame; ``run_csv`` feeds it from
delivered trade CSV files and ``run_from_config`` validates one XML
configuration first, failing before anything is read or written when it is
invalid.  All three build one lazy plan that ends in a single write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.spec import CandleSpec
from candlewick.operators.candles import candles
from candlewick.sources.sinks import format_candles, write_candle_files
from candlewick.plans.storage import new_folder, qualified, remove_own_folder
from candlewick.sources.symbol_files import compare_files, read_symbol_files, write_symbol_files
from candlewick.sources.trade_lines import materialize, read_trades


def _check_not_inside(spark: SparkSession, input_path: str | None, out_dir: str) -> None:
    if input_path is None:
        return
    a, b = (qualified(spark, p).rstrip("/") + "/" for p in (input_path, out_dir))
    if a.startswith(b):
        raise ValueError(f"input {input_path} lies inside the output folder {out_dir}; refusing to clean it")


def run(trades: DataFrame, out_dir: str, spec: CandleSpec = CandleSpec(), sort: bool = False,
        clean: bool = False, input_path: str | None = None, named: bool = False) -> None:
    """Compute candles of ``trades`` and write them per trimmed symbol.

    The files are ``symbol=<symbol>/part-*.txt``, or ``<symbol>.csv`` with
    ``named``, which replaces files but can't clean the folder.

    ``clean`` empties ``out_dir`` first; otherwise only the files of this
    run's symbols are replaced.  With ``input_path`` given, cleaning a folder
    that contains the input is refused.
    """
    if clean and named:
        raise ValueError("named candle files can't be written with clean; give an empty folder")
    if clean:
        _check_not_inside(trades.sparkSession, input_path, out_dir)
    found = format_candles(candles(trades, spec))
    if named:
        write_symbol_files(found, out_dir, sort=sort)
    else:
        write_candle_files(found, out_dir, sort=sort, clean=clean)


def run_checked(trades: DataFrame, out_dir: str, golden_dir: str, spec: CandleSpec = CandleSpec()) -> DataFrame:
    """Write sorted ``<symbol>.csv`` files to ``out_dir`` and compare them with those in ``golden_dir``.

    Returns one row per file in either folder; unless all are the same, the
    run is reported as failed in the log.
    """
    spark = trades.sparkSession
    run(trades, out_dir, spec, sort=True, named=True)
    report = compare_files(read_symbol_files(spark, golden_dir), read_symbol_files(spark, out_dir)).checkpoint()
    failed = report.where("verdict != 'same'").count()
    if failed:
        logging.getLogger(__name__).error("Run failed: %d files in %s are not as in %s", failed, out_dir, golden_dir)
    return report


def run_csv(spark: SparkSession, path: str, out_dir: str, spec: CandleSpec = CandleSpec(),
            sort: bool = False, clean: bool = False, trades_table: str | None = None, named: bool = False) -> None:
    """The job over trade CSV files under ``path``.

    The files are first loaded into a typed trade table (``trades_table``, or
    a fresh folder under the shared checkpoint folder, removed after the run),
    then candles are computed from that table.
    """
    if clean:
        _check_not_inside(spark, path, out_dir)
    own = None if trades_table else new_folder(spark, "trades")
    try:
        typed = materialize(read_trades(spark, path), trades_table or own)
        run(typed, out_dir, spec, sort=sort, clean=clean, input_path=path, named=named)
    finally:
        if own:
            remove_own_folder(spark, own)


def run_from_config(spark: SparkSession, path: str, config_xml: str, out_dir: str,
                    sort: bool = False, clean: bool = False, named: bool = False) -> CandleSpec:
    """One run over trade CSV files driven by one XML configuration document.

    The configuration is parsed and validated before any trade is read; an
    invalid one raises ``SpecError`` naming the parameter and leaves
    ``out_dir`` untouched.  Returns the resolved spec.
    """
    spec = CandleSpec.from_xml(config_xml)
    run_csv(spark, path, out_dir, spec, sort=sort, clean=clean, named=named)
    return spec
