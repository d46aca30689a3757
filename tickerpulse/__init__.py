"""tickerpulse: forum discussion and market prices, as Spark jobs.

The library loads archived forum posts and comments, tags them with the
tickers they mention, labels their text with sentiment scorers and relates
daily mood and community size to daily price bars.  Every step is a
``DataFrame -> DataFrame`` function; tickers, cohorts, label columns and
price measures are group keys, so one call handles any number of tickers.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not install it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
