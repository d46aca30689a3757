"""The whole study in one go: sentiment against price, cohort differences, community size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.plans import analysis
from tickerpulse.session import work_dir
from tickerpulse.sources.store import open_store

READS = ("posts", "posts_stocks_xref", "stocks", "cohorts", "daily_bars")
CORRELATION = ("col_a", "col_b", "n", "r")
#: Each analysis with the expressions that give subject, item_a, item_b, n and value.
ANALYSES = {
    analysis.sentiment_price_corr: ("symbol", *CORRELATION),
    analysis.pooled_sentiment_corr: ("'all'", *CORRELATION),
    analysis.granger_sweep: ("symbol", "measure", "direction", "n", "f_pvalue"),
    analysis.period_mean_score: ("symbol", "score_column", "CAST(calendar_year AS STRING)", "days", "mean_score"),
    analysis.cohort_ttest: ("'all'", f"'{analysis.SUCCESSFUL}'", f"'{analysis.UNSUCCESSFUL}'", "n_a + n_b", "p_value"),
    analysis.post_share_corr: ("cohort", *CORRELATION),
    analysis.author_price_corr: ("cohort", *CORRELATION),
    analysis.cohort_author_days: ("cohort", "'author_days'", "'all'", "NULL", "author_days"),
}


def analysis_report(spark: SparkSession, base_dir: str, store_dir: str | None = None, out: str | None = None) -> DataFrame:
    """One row per result of eight analyses: analysis, subject, item_a, item_b, n and value.

    All of them see the version of the store that was published when the report
    began.  ``out``, a new folder, gets a table with all columns of each
    analysis, and the series of authors and sentiment for plotting.
    """
    out = (out or work_dir(spark, "report")).rstrip("/")
    store = open_store(spark, base_dir, store_dir)
    tables = {name: store.read(name) for name in READS}
    rows = []
    for analyse, columns in ANALYSES.items():
        name = analyse.__name__
        analyse(spark, tables).write.parquet(path := f"{out}/{name}.parquet")
        subject, item_a, item_b, n, value = map(F.expr, columns)
        rows.append(spark.read.parquet(path).select(
            F.lit(name).alias("analysis"), subject.alias("subject"), item_a.alias("item_a"), item_b.alias("item_b"),
            n.cast("long").alias("n"), value.cast("double").alias("value")))
    analysis.author_series(spark, tables, f"{out}/author_series")
    analysis.sentiment_series(spark, tables, f"{out}/sentiment_series")
    return reduce(DataFrame.unionByName, rows)
