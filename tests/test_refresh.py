import pytest

from tickerpulse.plans import corpus, refresh
from tickerpulse.sources.store import Store
from tickerpulse.sources.tables import Tables


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory):
    """The folder of a store refreshed once, and its rows."""
    folder = str(tmp_path_factory.mktemp("store"))
    return folder, refresh.publish_refresh(spark, odd, folder).cache()


def test_a_second_refresh_over_the_published_store_changes_nothing(spark, odd, published):
    folder, once = published
    first = rows(once)
    stored = Tables(spark, odd)
    added = corpus.collect_posts(spark, odd).count()
    assert once.where("kind = 'post'").count() == stored.posts.count() + added
    assert once.where("kind = 'comment'").count() > stored.comments.count()
    assert rows(refresh.publish_refresh(spark, odd, folder)) == first
    assert Store(spark, folder, stored).published == 2


@pytest.mark.parametrize("stopped_at", ["new_comments", "posts_stocks_xref", "comments"])
def test_a_stopped_refresh_is_continued(spark, odd, tmp_path, monkeypatch, published, stopped_at):
    whole = rows(published[1])
    keep, built = Store.keep, []

    def stop(self, name, build):
        if name == stopped_at:
            raise InterruptedError(name)
        return keep(self, name, build)

    def watch(self, name, build):
        return keep(self, name, lambda: built.append(name) or build())

    monkeypatch.setattr(Store, "keep", stop)
    with pytest.raises(InterruptedError):
        refresh.publish_refresh(spark, odd, str(tmp_path / "parts"))
    store = Store(spark, str(tmp_path / "parts"), Tables(spark, odd))
    assert store.published == 0 and store.read("posts").count() == Tables(spark, odd).posts.count()
    monkeypatch.setattr(Store, "keep", watch)
    assert rows(refresh.publish_refresh(spark, odd, str(tmp_path / "parts"))) == whole
    assert built[0] == stopped_at
