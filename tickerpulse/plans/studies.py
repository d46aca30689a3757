"""Studies of what the forum's posts are worth: surges, authors, words, forecasts, scorers.

Posts are reduced to rows per ticker and day (or author) before they meet
prices, so everything after the first aggregate grows with the calendar and
the number of tickers, not with the forum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import to_day, utc_date
from tickerpulse.functions.text import distinct_words
from tickerpulse.operators import influence, posts as P, prices
from tickerpulse.operators.sentiment import small_table
from tickerpulse.plans.analysis import STUDY_END, STUDY_START, TITLE_LABEL, daily_sentiment, listed_symbols
from tickerpulse.sources.tables import Tables

WINDOW = 2
SURGE_POSTS, SURGE_RATIO, QUIET_DAYS, DAYS_TO_BAR = 3, 3, 28, 7
FIRST_OFFSET, LAST_OFFSET = -5, 10
#: Squares below this share of all squares are rounding errors.
ROUNDING = 1e-12


def scorer_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column, how often both scorers agree, also beyond chance (Cohen's kappa)."""
    t = Tables(spark, base_dir)
    columns = [(t.posts, "title"), (t.posts, "post_text"), (t.comments, "body")]
    labels = reduce(DataFrame.unionByName, [
        table.select(F.lit(text).alias("text_column"), F.col(f"vader_score_{text}").alias("vader"),
                     F.col(f"roberta_score_{text}").alias("roberta")) for table, text in columns])
    pairs = labels.dropna().groupBy("text_column", "vader", "roberta").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    same = F.when(F.col("vader") == F.col("roberta"), F.col("n")).otherwise(none)
    sides = F.array(
        F.struct(F.col("vader").alias("label"), F.col("n").alias("v"), none.alias("r"), same.alias("agreed")),
        F.struct(F.col("roberta").alias("label"), none.alias("v"), F.col("n").alias("r"), none.alias("agreed")))
    per_label = (pairs.select("text_column", F.inline(sides)).groupBy("text_column", "label")
                 .agg(F.sum("v").alias("v"), F.sum("r").alias("r"), F.sum("agreed").alias("agreed")))
    totals = per_label.groupBy("text_column").agg(
        F.sum("v").alias("texts"), F.sum("agreed").alias("agreed"),
        F.sum(F.col("v").cast("double") * F.col("r")).alias("chance"))
    p, e = F.col("agreed") / F.col("texts"), F.col("chance") / F.col("texts") / F.col("texts")
    return totals.select("text_column", "texts", "agreed", F.when(e < 1, (p - e) / (1 - e)).alias("kappa"))


def author_track_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author, how often prices moved the way their positive and negative titles said."""
    t = Tables(spark, base_dir)
    calls = (t.posts.where(F.col("author").isNotNull() & F.col(TITLE_LABEL).isin("positive", "negative"))
             .select("id", "author", utc_date("created_at").alias("date"),
                     F.when(F.col(TITLE_LABEL) == "positive", 1).otherwise(-1).alias("direction"))
             .join(P.tag_weights(t.posts_stocks_xref, listed_symbols(t)), "id"))
    bars = (prices.forward_price_means(t.daily_bars, WINDOW).where("close > 0 AND rolling_close IS NOT NULL")
            .select("symbol", "date", (F.col("rolling_close") / F.col("close") - 1).alias("change")))
    moves = calls.join(bars, ["symbol", "date"]).select("author", (F.col("change") * F.col("direction")).alias("move"))
    return moves.groupBy("author").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("move") > 0).alias("hits"),
        F.avg((F.col("move") > 0).cast("int")).alias("hit_rate"), F.avg("move").alias("mean_move"))


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author, the answers they got and their influence: high for those whom influential authors answer."""
    t = Tables(spark, base_dir)
    texts = (t.posts.select(F.concat(F.lit("t3_"), "id").alias("parent_id"), "author")
             .union(t.raw_comments.select(F.concat(F.lit("t1_"), "id"), "author"))
             .union(t.comments.select(F.concat(F.lit("t1_"), "id"), "author")))
    return influence.author_influence(t.raw_comments.select("id", "parent_id", "author"), texts)


def market_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, how prices moved after posts about a ticker with it and without it.

    A post's words leave its row as an array, so the tickers it names repeat
    no text, and each word's moves are summed up before they are shuffled.
    """
    t = Tables(spark, base_dir)
    tokens = t.lexicon.where(F.col("token").rlike(r"^\p{Punct}|\p{Punct}$")).select("token")
    words = distinct_words([F.col("title"), F.col("post_text")], [token for token, in small_table(tokens)])
    bars = (prices.forward_price_means(t.daily_bars, WINDOW).where("close > 0 AND rolling_close IS NOT NULL")
            .select("symbol", "date", (F.col("rolling_close") / F.col("close") - 1).alias("move")))
    days = t.posts.select("id", utc_date("created_at").alias("date"))
    moves = days.join(P.tag_weights(t.posts_stocks_xref, listed_symbols(t)), "id").join(bars, ["symbol", "date"]).select("id", "move")
    total = moves.agg(F.count("move").alias("n"), F.avg("move").alias("mean"), F.var_pop("move").alias("var"))
    found = (t.posts.select("id", words.alias("words")).join(moves, "id").select(F.explode("words").alias("word"), "move")
             .groupBy("word").agg(F.count("move").alias("cases"), F.avg("move").alias("mean_move"), F.var_pop("move").alias("own")))
    # squares around the mean: those of all cases are the word's, the others' and those between both means
    cases, others, apart = F.col("cases"), F.col("n") - F.col("cases"), F.col("mean_move") - F.col("other_mean_move")
    squares = F.greatest(F.lit(0.0), F.col("n") * F.col("var") - cases * F.col("own") - apart * apart * cases * others / F.col("n"))
    spread = F.col("own") / (cases - 1) + squares / others / (others - 1)
    varies = cases * F.col("own") + squares > ROUNDING * F.col("n") * F.col("var")
    return (found.crossJoin(F.broadcast(total))
            .withColumn("other_mean_move", F.when(others > 0, (F.col("n") * F.col("mean") - cases * F.col("mean_move")) / others))
            .withColumn("t_stat", F.when((cases > 1) & (others > 1) & varies, apart / F.sqrt(spread)))
            .join(t.lexicon.select(F.col("token").alias("word"), "valence"), "word", "left")
            .select("word", "cases", "mean_move", "other_mean_move", "t_stat", "valence"))


def surges(t: Tables) -> DataFrame:
    """``(symbol, date)`` of days with far more posts about a ticker than in the four weeks before."""
    dated = t.posts.select("id", utc_date("created_at").alias("date")).where(F.col("date").isNotNull())
    daily = (dated.join(P.tag_weights(t.posts_stocks_xref, listed_symbols(t)), "id")
             .groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("posts")))
    before = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(-QUIET_DAYS, -1)
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0))
    first = dated.agg(F.date_add(F.min("date"), QUIET_DAYS)).scalar()
    return (daily.withColumn("usual", usual)
            .where((F.col("posts") >= SURGE_POSTS) & (F.col("posts") * QUIET_DAYS > F.col("usual") * SURGE_RATIO)
                   & (F.col("date") >= first))
            .select("symbol", "date"))


def discussion_surge_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price change around surges of discussion, by trading days from the first bar after each."""
    t = Tables(spark, base_dir)
    bars = prices.clean_bars(t.daily_bars).select(
        "symbol", "date", "close", F.row_number().over(Window.partitionBy("symbol").orderBy("date")).alias("bar"))
    days = F.sequence(F.col("date"), F.date_add("date", DAYS_TO_BAR))
    events = (surges(t).select("symbol", F.col("date").alias("surge"), F.explode(days).alias("date"))
              .join(bars.where("close > 0"), ["symbol", "date"])
              .groupBy("symbol", "surge").agg(F.min(F.struct("bar", "close")).alias("event"))
              .select("symbol", "event.bar", F.col("event.close").alias("event_close")).distinct())
    around = events.select("symbol", "event_close", "bar", F.explode(F.sequence(
        F.lit(FIRST_OFFSET), F.lit(LAST_OFFSET))).alias("bar_offset")).withColumn("bar", F.col("bar") + F.col("bar_offset"))
    returns = (around.join(bars, ["symbol", "bar"])
               .select("bar_offset", (F.col("close") / F.col("event_close") - 1).alias("return")))
    offsets = spark.range(FIRST_OFFSET, LAST_OFFSET + 1).select(F.col("id").cast("int").alias("bar_offset"))
    return offsets.join(returns, "bar_offset", "left").groupBy("bar_offset").agg(
        F.count("return").alias("events"), F.avg("return").alias("mean_return"),
        F.avg((F.col("return") > 0).cast("int")).alias("up_share"))


def sentiment_forecast_backtest(spark: SparkSession, base_dir: str, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Each day's price change beside forecasts fitted only on what was known before its month.

    ``baseline`` is the mean of past changes, ``forecast`` a line fitted to past
    sentiment; :func:`forecast_errors` compares them.
    """
    t = Tables(spark, base_dir)
    last_averaged = F.lead("date", 3 * WINDOW - 1).over(Window.partitionBy("symbol").orderBy("date"))
    bars = (prices.forward_price_means(t.daily_bars, WINDOW).withColumn("known", last_averaged)
            .where("close > 0 AND rolling_close > 0")
            .select("symbol", F.col("date").alias("created_date"), "known",
                    F.ln(F.col("rolling_close") / F.col("close")).alias("actual")))
    rows = (daily_sentiment(t, listed_symbols(t), TITLE_LABEL, start, end).join(bars, ["symbol", "created_date"])
            .withColumn("month", F.trunc("created_date", "month")))
    next_month = F.add_months(F.trunc("known", "month"), 1)
    end_day = F.lit(to_day(end))
    fits = (rows.where(next_month < end_day)
            .select("score", "actual", F.explode(F.sequence(next_month, end_day, F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("train_rows"), F.avg("actual").alias("baseline"),
                 F.when(F.min("score") < F.max("score"), F.regr_slope("actual", "score")).alias("slope"),
                 F.regr_intercept("actual", "score").alias("intercept")))
    return rows.join(fits, "month", "left").select(
        "symbol", "created_date", "score", "actual", F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
        "baseline", (F.col("intercept") + F.col("slope") * F.col("score")).alias("forecast"))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Mean squared error of forecast and baseline over the days that have both."""
    return backtest.where("forecast IS NOT NULL").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("forecast_mse"),
        F.avg(F.pow(F.col("baseline") - F.col("actual"), 2)).alias("baseline_mse"))


def sentiment_strategy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly return of the tickers with more positive than negative titles in the week before, beside that of all discussed ones.

    Moods and returns are a row per ticker and week before they meet, so only
    the tags and the posts' ids, days and labels are shuffled.  A week's row depends on
    nothing after it.
    """
    t = Tables(spark, base_dir)
    week_before = F.date_trunc("week", F.date_add(utc_date("created_at"), 7)).cast("date")
    sign = F.when(F.col(TITLE_LABEL) == "positive", 1).when(F.col(TITLE_LABEL) == "negative", -1).otherwise(0)
    moods = (t.posts.where(F.col(TITLE_LABEL).isNotNull()).select("id", week_before.alias("week_start"), sign.alias("sign"))
             .join(P.tag_weights(t.posts_stocks_xref, listed_symbols(t)), "id")
             .groupBy("symbol", "week_start").agg(F.sum("sign").alias("mood")))
    returns = (prices.clean_bars(t.daily_bars).groupBy("symbol", F.date_trunc("week", "date").cast("date").alias("week_start"))
               .agg(F.min_by("open", "date").alias("first"), F.max_by("close", "date").alias("last")).where("first > 0")
               .select("symbol", "week_start", (F.col("last") / F.col("first") - 1).alias("change")))
    held = F.col("mood") > 0
    weeks = moods.join(returns, ["symbol", "week_start"]).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(held).alias("held"),
        F.coalesce(F.avg(F.when(held, F.col("change"))), F.lit(0.0)).alias("strategy_return"), F.avg("change").alias("market_return"))
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.select("*", *(F.product(1 + F.col(f"{side}_return")).over(so_far).alias(f"{side}_growth") for side in ("strategy", "market")))
