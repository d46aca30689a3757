"""The report holds what its analyses return alone, from one version of the store."""

import pytest

from tickerpulse.plans import analysis, report
from tickerpulse.sources.store import open_store


def test_report_equals_single_analyses_of_one_version(spark, odd, tmp_path, monkeypatch):
    store = open_store(spark, odd, str(tmp_path / "store"))
    store.keep("posts", lambda: store.first.posts.where("num_comments > 3"))
    store.publish()
    tables = {name: store.read(name) for name in report.READS}
    days = analysis.cohort_author_days

    def refreshed_meanwhile(spark, base):
        if store.published == 1:
            store.keep("posts", lambda: store.first.posts.limit(0))
            store.publish()
        return days(spark, base)

    refreshed_meanwhile.__name__ = days.__name__
    analyses = {refreshed_meanwhile if f is days else f: c for f, c in report.ANALYSES.items()}
    monkeypatch.setattr(report, "ANALYSES", dict(reversed(analyses.items())))
    got = report.analysis_report(spark, odd, str(tmp_path / "store"), str(tmp_path / "out")).toPandas()
    assert store.published == 2 and not got.duplicated(["analysis", "subject", "item_a", "item_b"]).any()
    for analyse, value in ((days, "author_days"), (analysis.post_share_corr, "r"), (analysis.cohort_ttest, "p_value")):
        alone = analyse(spark, tables).toPandas()
        mine = got[got.analysis == analyse.__name__]
        assert len(alone) == len(mine) > 0
        assert sorted(mine.value.dropna()) == pytest.approx(sorted(alone[value].dropna().astype(float)))
        assert set(spark.read.parquet(str(tmp_path / "out" / f"{analyse.__name__}.parquet")).columns) == set(alone.columns)
    assert set(got.analysis) == {f.__name__ for f in report.ANALYSES}
    for series in ("author_series", "sentiment_series"):
        assert spark.read.parquet(str(tmp_path / "out" / series)).count() > 0
