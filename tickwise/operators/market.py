"""How symbols trade against their own past and against each other."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 16  # symbols are dealt to so many blocks, and every pair of blocks is a task
SMALLEST_RANGE = 1e-9  # returns that differ by less are constant
MATRIX_CELLS = 1 << 22


def relative_volume(summary: DataFrame) -> DataFrame:
    """Each window's volume beside the mean volume of the symbol's windows at
    the same UTC time of day on all earlier dates (``summary`` has one row per
    symbol and window_start).

    Windows whose volume is null (beyond 64 bits) are not counted, and dates
    without a window are left out.  A task holds one row per date."""
    micros = F.unix_micros("window_start")
    earlier = Window.partitionBy("symbol", F.pmod(micros, F.lit(86_400_000_000))).orderBy(
        "window_start").rowsBetween(Window.unboundedPreceding, -1)
    rows = summary.select("symbol", "window_start", "total_volume", F.count("total_volume").over(earlier).alias("earlier_days"),
                          F.avg("total_volume").over(earlier).alias("usual_volume"))
    return rows.withColumn("relative_volume", F.try_divide(F.col("total_volume").cast("double"), "usual_volume"))


def paired_returns(close: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of returns and correlation of one series with each of ``others``.

    Series are logarithms of closes over the same days, NaN where there is
    none.  A return spans two successive days that both series have."""
    common = ~np.isnan(close) & ~np.isnan(others)
    last = np.maximum.accumulate(np.where(common, np.arange(len(close)), -1), axis=1)
    before = np.concatenate([np.full((len(others), 1), -1), last[:, :-1]], axis=1)
    valid = common & (before >= 0)
    n = valid.sum(axis=1)
    a = np.where(valid, close - close[before], np.nan)
    b = np.where(valid, others - np.take_along_axis(others, before, axis=1), np.nan)
    constant = np.zeros(len(others), dtype=bool)
    centred = []
    for x in (a, b):
        constant |= np.where(valid, x, -np.inf).max(axis=1) - np.where(valid, x, np.inf).min(axis=1) < SMALLEST_RANGE
        x = np.where(valid, x, 0.0)
        centred.append(np.where(valid, x - (x.sum(axis=1) / np.maximum(n, 1))[:, None], 0.0))
    a, b = centred
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    return n, np.where(constant, np.nan, np.clip(r, -1.0, 1.0))


def _block_pair(rows: pd.DataFrame) -> pd.DataFrame:
    series = rows.pivot(index="symbol", columns="day", values="close").sort_index(axis=1)
    symbols, closes = series.index.to_numpy(), np.log(series.to_numpy(dtype=float))
    block = rows.drop_duplicates("symbol").set_index("symbol")["block"].loc[symbols].to_numpy()
    one_block = (block == block[0]).all()
    same = rows["i"].iloc[0] == rows["j"].iloc[0]
    step = max(1, MATRIX_CELLS // closes.shape[1])
    first, second, returns, correlation = [], [], [np.empty(0, np.int64)], [np.empty(0)]
    for k in range(len(symbols) if same or not one_block else 0):
        later = np.arange(k + 1, len(symbols))
        later = later if same else later[block[later] != block[k]]
        for at in range(0, len(later), step):
            part = later[at:at + step]
            n, r = paired_returns(closes[k], closes[part])
            kept = n >= 2
            first += [symbols[k]] * int(kept.sum())
            second += symbols[part[kept]].tolist()
            returns.append(n[kept])
            correlation.append(r[kept])
    return pd.DataFrame({"symbol_a": pd.Series(first, dtype=object), "symbol_b": pd.Series(second, dtype=object),
                         "returns": np.concatenate(returns), "correlation": np.concatenate(correlation)})


def return_correlation(closes: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Pearson's correlation of daily log returns for every pair of symbols
    with at least two returns; null where either series is constant.

    Only days that both symbols have count, so returns differ from pair to
    pair.  Symbols are dealt to blocks, and each pair of blocks is compared in
    one task, which holds one close per day of its symbols."""
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    dealt = closes.where("close > 0").select("symbol", "day", "close", own.alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = dealt.select("symbol", "day", "close", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = pairs.groupBy("i", "j").applyInPandas(_block_pair, "symbol_a string, symbol_b string, returns long, correlation double")
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
