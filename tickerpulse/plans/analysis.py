"""Does forum sentiment or community size relate to later prices?

Daily sentiment per ticker, shares of the day's posts and unique authors,
each beside the day's bar and its forward price means, and the
correlations, cohort t-tests and Granger tests over them.

Scale: the only post-sized work is the join of posts to the (pre-collapsed)
ticker bridge and the daily aggregate after it; everything downstream has
tickers x days rows.  Price bars are joined on ``(symbol, date)`` after the
aggregate, where adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.time import in_half_open, utc_date
from tickerpulse.operators import community, posts as P, prices, stats
from tickerpulse.sources.schemas import LABEL_COLUMNS_COMMENTS, LABEL_COLUMNS_POSTS
from tickerpulse.session import work_dir
from tickerpulse.sources import sinks
from tickerpulse.sources.tables import Tables

RAW_AND_FORWARD = ("open", "high", "low", "close", "volume", *prices.ROLLING)
PANEL_MEASURES = ("score", *RAW_AND_FORWARD)
FORWARD_ONLY = prices.ROLLING
SUCCESSFUL, UNSUCCESSFUL = "successful", "unsuccessful"

# Study settings: title sentiment over the whole study period with window 2,
# body sentiment for the Granger sweep with window 5.
TITLE_LABEL = "roberta_score_title"
BODY_LABEL = "roberta_score_post_text"
STUDY_START, STUDY_END = "2020-12-01", "2023-01-01"
GRANGER_START, GRANGER_END = "2020-12-01", "2022-11-01"
# Order of the cohort tickers in the pooled Granger sequence.
POOLED_SYMBOL_ORDER = ("KRKN", "BLZR", "TNDR", "DOGY")


# --------------------------------------------------------------------------- symbols

def cohort_symbols(t: Tables) -> DataFrame:
    return t.cohorts.select("symbol", "cohort").where(F.col("symbol").isNotNull())


def listed_symbols(t: Tables) -> DataFrame:
    return t.stocks.select("symbol").where(F.col("symbol").isNotNull())


def listed_cohort_symbols(t: Tables) -> DataFrame:
    return cohort_symbols(t).join(listed_symbols(t), "symbol", "left_semi")


# --------------------------------------------------------------------------- prices

def load_price_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean bar per ticker and trading day."""
    return prices.clean_bars(Tables(spark, base_dir).daily_bars)


def forward_price_means(spark: SparkSession, base_dir: str, window: int = 5) -> DataFrame:
    """Every bar with the forward means of its five measures."""
    return prices.forward_price_means(Tables(spark, base_dir).daily_bars, window)


def _bars(t: Tables, window: int) -> DataFrame:
    return prices.forward_price_means(t.daily_bars, window)


# --------------------------------------------------------------------------- posts

def posts_for_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged posts of the cohort tickers, one row per matching tag."""
    t = Tables(spark, base_dir)
    return P.posts_for_symbols(t.posts, t.posts_stocks_xref, cohort_symbols(t))


def sentiment_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of each of the four labels per listed ticker, in long form."""
    t = Tables(spark, base_dir)
    return P.sentiment_long(t.posts, t.posts_stocks_xref, listed_symbols(t))


def total_posts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return community.total_posts_per_day(Tables(spark, base_dir).posts)


def daily_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged posts per ticker, day, label column and label (no NULL filter)."""
    t = Tables(spark, base_dir)
    tagged = P.weighted_tagged(t.posts, t.posts_stocks_xref, listed_symbols(t), LABEL_COLUMNS_POSTS)
    long = tagged.unpivot(["symbol", "created_date", "tags"], list(LABEL_COLUMNS_POSTS),
                          "score_column", "label")
    return (long.where(F.col("label").isNotNull())
            .groupBy("symbol", "created_date", "score_column", "label")
            .agg(F.sum("tags").alias("posts")))


# --------------------------------------------------------------------------- sentiment panels

def daily_sentiment(t: Tables, symbols: DataFrame, score_column: str, start, end,
                    keys=("symbol",)) -> DataFrame:
    """Daily mean of one label over complete posts, per ``keys`` and day."""
    kept = P.complete_texts(t.posts, LABEL_COLUMNS_POSTS)
    tagged = P.weighted_tagged(kept, t.posts_stocks_xref, symbols, [score_column])
    tagged = tagged.where(in_half_open(F.col("created_date"), start, end))
    daily = P.daily_label_means(tagged, [score_column], keys)
    return daily.select(*keys, "created_date", F.col(score_column).alias("score"))


def sentiment_panel(t: Tables, symbols: DataFrame, score_column: str = TITLE_LABEL,
                    start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    """Daily score per ticker left-joined to that ticker's bar and forward means."""
    daily = daily_sentiment(t, symbols, score_column, start, end)
    bars = _bars(t, window).withColumnRenamed("date", "created_date")
    return daily.join(bars, ["symbol", "created_date"], "left").select(
        "symbol", "created_date", "score", *RAW_AND_FORWARD)


def pooled_sentiment_panel(t: Tables, symbols: DataFrame, score_column: str, start, end,
                           window: int) -> DataFrame:
    """One daily score over all ``symbols`` joined on the date alone to each of their bars."""
    daily = daily_sentiment(t, symbols, score_column, start, end, keys=())
    bars = (_bars(t, window).join(symbols.select("symbol"), "symbol", "left_semi")
            .withColumnRenamed("date", "created_date"))
    return daily.join(bars, "created_date", "left").select(
        "symbol", "created_date", "score", *RAW_AND_FORWARD)


def sentiment_price_panel(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                          start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    t = Tables(spark, base_dir)
    return sentiment_panel(t, cohort_symbols(t), score_column, start, end, window)


def sentiment_price_corr(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                         start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    """Per ticker, Pearson r of daily sentiment with raw and forward prices."""
    panel = sentiment_price_panel(spark, base_dir, score_column, start, end, window)
    return stats.pearson_long(panel, ["symbol"], PANEL_MEASURES)


def sentiment_price_spearman(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                             start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    panel = sentiment_price_panel(spark, base_dir, score_column, start, end, window)
    return stats.spearman_long(panel, ["symbol"], PANEL_MEASURES)


def sentiment_price_kendall(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                            start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    panel = sentiment_price_panel(spark, base_dir, score_column, start, end, window)
    return stats.kendall_long(panel, ["symbol"], PANEL_MEASURES)


def all_ticker_sentiment_corr(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                              start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    """The sentiment-price correlation matrix for every listed ticker in one pass."""
    t = Tables(spark, base_dir)
    panel = sentiment_panel(t, listed_symbols(t), score_column, start, end, window)
    return stats.pearson_long(panel, ["symbol"], PANEL_MEASURES)


def pooled_sentiment_corr(spark: SparkSession, base_dir: str, score_column: str = TITLE_LABEL,
                          start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    """One pooled daily score over the cohort tickers against every ticker's forward means."""
    t = Tables(spark, base_dir)
    panel = pooled_sentiment_panel(t, cohort_symbols(t), score_column, start, end, window)
    return stats.pearson_long(panel, [], ("score", *FORWARD_ONLY))


# --------------------------------------------------------------------------- Granger

def _complete_rows(df: DataFrame, columns) -> DataFrame:
    return df.dropna(subset=list(columns))


def granger_sweep(spark: SparkSession, base_dir: str, score_column: str = BODY_LABEL,
                  start=GRANGER_START, end=GRANGER_END, window: int = 5, lags: int = 2,
                  symbols: DataFrame | None = None) -> DataFrame:
    """Per ticker, two-lag Granger tests between body sentiment and each price measure."""
    t = Tables(spark, base_dir)
    symbols = cohort_symbols(t) if symbols is None else symbols
    panel = sentiment_panel(t, symbols, score_column, start, end, window)
    series = _complete_rows(panel, PANEL_MEASURES)
    return stats.granger_tests(series, ["symbol"], ["created_date"], "score",
                               prices.PRICE_MEASURES, lags)


def all_ticker_granger(spark: SparkSession, base_dir: str, score_column: str = BODY_LABEL,
                       start=GRANGER_START, end=GRANGER_END, window: int = 5,
                       lags: int = 2) -> DataFrame:
    """The Granger sweep for every listed ticker in one pass."""
    t = Tables(spark, base_dir)
    return granger_sweep(spark, base_dir, score_column, start, end, window, lags,
                         symbols=listed_symbols(t))


def pooled_granger_sweep(spark: SparkSession, base_dir: str, score_column: str = BODY_LABEL,
                         start=GRANGER_START, end=GRANGER_END, window: int = 5, lags: int = 2,
                         symbol_order=POOLED_SYMBOL_ORDER) -> DataFrame:
    """The Granger sweep on the pooled sequence: cohort tickers' rows ordered by date.

    Within a date rows follow ``symbol_order``; a lag is simply the preceding
    row of the one sequence.  The sequence has at most days x tickers rows,
    one window partition per price measure.
    """
    t = Tables(spark, base_dir)
    panel = pooled_sentiment_panel(t, cohort_symbols(t), score_column, start, end, window)
    series = _complete_rows(panel, PANEL_MEASURES).withColumn(
        "symbol_position",
        F.array_position(F.array(*[F.lit(s) for s in symbol_order]), F.col("symbol")))
    return stats.granger_tests(series, [], ["created_date", "symbol_position", "symbol"], "score",
                               prices.PRICE_MEASURES, lags)


# --------------------------------------------------------------------------- cohorts

def _cohort_sentiment_long(t: Tables) -> DataFrame:
    long = P.sentiment_long(t.posts, t.posts_stocks_xref, listed_cohort_symbols(t))
    return long.join(cohort_symbols(t), "symbol")


def period_mean_score(spark: SparkSession, base_dir: str, years=(2021, 2022)) -> DataFrame:
    """Mean of daily means per cohort ticker, label column and calendar year."""
    t = Tables(spark, base_dir)
    long = _cohort_sentiment_long(t)
    year = F.year("created_date")
    return (long.where(year.isin(list(years)))
            .groupBy("symbol", "score_column", year.alias("calendar_year"))
            .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("days")))


def cohort_ttest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled-variance t-test of daily scores, successful against unsuccessful tickers."""
    long = _cohort_sentiment_long(Tables(spark, base_dir))
    return stats.pooled_ttest(long, "cohort", SUCCESSFUL, UNSUCCESSFUL, "score")


def cohort_ttest_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort t-test run separately per label column."""
    long = _cohort_sentiment_long(Tables(spark, base_dir))
    return stats.pooled_ttest(long, "cohort", SUCCESSFUL, UNSUCCESSFUL, "score",
                              keys=["score_column"])


def sentiment_series_rows(spark: SparkSession, base_dir: str,
                          score_column: str = TITLE_LABEL) -> DataFrame:
    """Daily series of one label column per cohort ticker."""
    long = _cohort_sentiment_long(Tables(spark, base_dir))
    return (long.where(F.col("score_column") == score_column)
            .select("symbol", "created_date", "score"))


SENTIMENT_SERIES = T.StructType([T.StructField("symbol", T.StringType()),
                                 T.StructField("created_date", T.DateType()),
                                 T.StructField("score", T.DoubleType())])


def sentiment_series(spark: SparkSession, base_dir: str, out: str | None = None,
                     score_column: str = TITLE_LABEL) -> DataFrame:
    """Write the sentiment series partitioned by ticker (one folder per plot) and return it."""
    out = out or work_dir(spark, "sentiment_series")
    sinks.write_series(sentiment_series_rows(spark, base_dir, score_column), out, "symbol")
    return sinks.read_series(spark, out, SENTIMENT_SERIES).select(*SENTIMENT_SERIES.fieldNames())


# --------------------------------------------------------------------------- community size

def post_share_panel(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    """Each cohort ticker's share of the day's posts beside its bar and forward means."""
    t = Tables(spark, base_dir)
    shares = community.post_shares(t.posts, t.posts_stocks_xref, cohort_symbols(t))
    bars = _bars(t, window).withColumnRenamed("date", "created_date")
    return shares.join(bars, ["symbol", "created_date"], "left").select(
        "symbol", "created_date", "num_posts", "total_num_posts", "post_share", *RAW_AND_FORWARD)


def post_share_corr(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    t = Tables(spark, base_dir)
    panel = post_share_panel(spark, base_dir, window).join(cohort_symbols(t), "symbol")
    return stats.pearson_long(panel, ["cohort"], ("post_share", *FORWARD_ONLY))


def pooled_post_share_corr(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    """Share rows meet every cohort ticker's bar on the same date (date-only join)."""
    t = Tables(spark, base_dir)
    cohorts = cohort_symbols(t)
    shares = (community.post_shares(t.posts, t.posts_stocks_xref, cohorts)
              .join(cohorts, "symbol").select("cohort", "created_date", "post_share"))
    bars = (_bars(t, window).join(cohorts, "symbol")
            .select("cohort", F.col("date").alias("created_date"), *FORWARD_ONLY))
    pooled = shares.join(bars, ["cohort", "created_date"], "left")
    return stats.pearson_long(pooled, ["cohort"], ("post_share", *FORWARD_ONLY))


def poster_panel(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    """One row per tagged post of a cohort ticker with that ticker's prices that day."""
    t = Tables(spark, base_dir)
    tagged = P.posts_for_symbols(t.posts, t.posts_stocks_xref, cohort_symbols(t))
    bars = _bars(t, window).withColumnRenamed("date", "created_date")
    return (tagged.select("id", "symbol", "author", "created_date")
            .join(bars, ["symbol", "created_date"], "left")
            .select("id", "symbol", "author", "created_date", *RAW_AND_FORWARD))


AUTHOR_PRICES = ("rolling_open", "rolling_high", "rolling_low", "rolling_close")


def _daily_unique_authors(t: Tables, window: int) -> DataFrame:
    counts = community.exact_unique_authors(t.posts, t.posts_stocks_xref, cohort_symbols(t))
    bars = (_bars(t, window).dropna(subset=list(AUTHOR_PRICES))
            .select("symbol", F.col("date").alias("created_date"), *AUTHOR_PRICES))
    return counts.join(bars, ["symbol", "created_date"]).select(
        "symbol", "created_date", "unique_authors", *AUTHOR_PRICES)


def daily_unique_authors(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    """Exact distinct authors per cohort ticker and trading day with forward prices."""
    return _daily_unique_authors(Tables(spark, base_dir), window)


def cohort_author_days(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    """Daily unique authors summed per cohort: author-days, not people."""
    t = Tables(spark, base_dir)
    return (_daily_unique_authors(t, window).join(cohort_symbols(t), "symbol")
            .groupBy("cohort").agg(F.sum("unique_authors").cast("bigint").alias("author_days")))


def author_price_corr(spark: SparkSession, base_dir: str, window: int = 2) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = _daily_unique_authors(t, window).join(cohort_symbols(t), "symbol")
    return stats.pearson_long(rows, ["cohort"],
                              ("unique_authors", "rolling_open", "rolling_close", "rolling_low",
                               "rolling_high"))


def author_series_rows(spark: SparkSession, base_dir: str, start="2021-01-01",
                       end="2022-01-01", window: int = 2) -> DataFrame:
    """Daily unique-author series per cohort ticker for one calendar year."""
    rows = _daily_unique_authors(Tables(spark, base_dir), window)
    return (rows.where(in_half_open(F.col("created_date"), start, end))
            .select("symbol", "created_date", "unique_authors"))


AUTHOR_SERIES = T.StructType([T.StructField("symbol", T.StringType()),
                              T.StructField("created_date", T.DateType()),
                              T.StructField("unique_authors", T.LongType())])


def author_series(spark: SparkSession, base_dir: str, out: str | None = None,
                  start="2021-01-01", end="2022-01-01", window: int = 2) -> DataFrame:
    """Write the unique-author series partitioned by ticker and return it."""
    out = out or work_dir(spark, "author_series")
    sinks.write_series(author_series_rows(spark, base_dir, start, end, window), out, "symbol")
    return sinks.read_series(spark, out, AUTHOR_SERIES).select(*AUTHOR_SERIES.fieldNames())


def approx_daily_unique_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    t = Tables(spark, base_dir)
    return community.approx_unique_authors(t.posts, t.posts_stocks_xref, listed_symbols(t), rsd)


def ticker_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged posts, tagged comments and distinct post authors per listed ticker and day."""
    t = Tables(spark, base_dir)
    symbols = listed_symbols(t)
    # One join and one aggregate for both post measures: repeated tags weigh
    # into the count but not into the distinct authors.
    post_side = (t.posts.select("id", "author", utc_date("created_at").alias("created_date"))
                 .join(P.tag_weights(t.posts_stocks_xref, symbols), "id")
                 .groupBy("symbol", "created_date")
                 .agg(F.sum("tags").alias("posts"), F.count_distinct("author").alias("post_authors")))
    comment_side = community.daily_tag_counts(t.comments, t.comments_stocks_xref, symbols, "comments")
    keys = ["symbol", "created_date"]
    # Texts without a creation time form one NULL day per ticker, so the keys match NULL-safely.
    joined = post_side.join(comment_side, [post_side[k].eqNullSafe(comment_side[k]) for k in keys], "full")
    return joined.select(*[F.coalesce(post_side[k], comment_side[k]).alias(k) for k in keys],
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("posts", "comments", "post_authors")])


# --------------------------------------------------------------------------- comments

def comment_sentiment_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of both comment labels per listed ticker, with the rows averaged."""
    t = Tables(spark, base_dir)
    return P.sentiment_long(t.comments, t.comments_stocks_xref, listed_symbols(t),
                            LABEL_COLUMNS_COMMENTS, with_counts=True)


def comment_sentiment_price_corr(spark: SparkSession, base_dir: str,
                                 score_column: str = "roberta_score_body",
                                 start=STUDY_START, end=STUDY_END, window: int = 2) -> DataFrame:
    """Per ticker, correlation of daily comment sentiment with raw and forward prices."""
    t = Tables(spark, base_dir)
    kept = P.complete_texts(t.comments, LABEL_COLUMNS_COMMENTS)
    tagged = P.weighted_tagged(kept, t.comments_stocks_xref, cohort_symbols(t), [score_column])
    tagged = tagged.where(in_half_open(F.col("created_date"), start, end))
    daily = P.daily_label_means(tagged, [score_column]).select(
        "symbol", "created_date", F.col(score_column).alias("score"))
    bars = _bars(t, window).withColumnRenamed("date", "created_date")
    panel = daily.join(bars, ["symbol", "created_date"], "left")
    return stats.pearson_long(panel, ["symbol"], PANEL_MEASURES)

