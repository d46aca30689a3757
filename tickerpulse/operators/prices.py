"""Daily price bars and their forward-looking means.

Bars are keyed by ``(symbol, date)``.  The forward mean of a measure at bar
``i`` is the mean over that ticker's bars ``i + offset`` to
``i + offset + window - 1``, counted in trading days; it is NULL unless all
``window`` bars exist.  The default offset is ``2 * window``, so with window
2 the mean covers the 4th and 5th trading days ahead.  Each ticker is its own
window partition: tickers never mix.

Bars are tickers x trading days (bounded by the calendar, not by the forum's
volume), so the window over one ticker is a few thousand rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICE_MEASURES = ("open", "high", "low", "close", "volume")
ROLLING = tuple(f"rolling_{m}" for m in PRICE_MEASURES)
PRICE_FILE_SUFFIX = "_us_d.csv"


def symbol_from_file_name(file_name):
    """Ticker from a price file name ``<ticker lower case>_us_d.csv``; NULL otherwise."""
    return F.when(
        file_name.endswith(PRICE_FILE_SUFFIX),
        F.upper(F.regexp_extract(file_name, r"^(.*)_us_d\.csv$", 1)),
    )


def clean_bars(daily_bars: DataFrame) -> DataFrame:
    """One bar per ``(symbol, date)`` from rows as delivered in per-ticker files.

    The ticker comes only from the file name; rows of other files are dropped
    and exact repeats collapse to one.
    """
    symbol = symbol_from_file_name(F.col("file_name"))
    return (
        daily_bars.select(symbol.alias("symbol"), "date", *PRICE_MEASURES)
        .where(F.col("symbol").isNotNull() & (F.length("symbol") > 0))
        .dropDuplicates(["symbol", "date"])
    )


def with_forward_means(bars: DataFrame, window: int = 5, offset: int | None = None) -> DataFrame:
    """Add ``rolling_<measure>`` forward means for the five price measures."""
    if window < 1:
        raise ValueError("window must be positive")
    start = 2 * window if offset is None else offset
    frame = (Window.partitionBy("symbol").orderBy("date")
             .rowsBetween(start, start + window - 1))
    cols = [
        F.when(F.count(m).over(frame) == window, F.avg(m).over(frame)).alias(f"rolling_{m}")
        for m in PRICE_MEASURES
    ]
    return bars.select("symbol", "date", *PRICE_MEASURES, *cols)


def forward_price_means(daily_bars: DataFrame, window: int = 5, offset: int | None = None) -> DataFrame:
    """Clean bars with their forward means; the base of every price join."""
    return with_forward_means(clean_bars(daily_bars), window, offset)
