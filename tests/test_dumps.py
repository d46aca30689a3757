"""A database dump comes back as its rows; what can't be read is set aside."""

import datetime as dt

from tickerpulse.sources import dumps
from tickerpulse.sources.store import Store
from tickerpulse.sources.tables import Tables


def test_dump_becomes_a_store(spark, tmp_path):
    # A made-up dump: columns in another order, texts that look like its own syntax, other tables and broken lines.
    posts = [r"a\\nb" + "\t" + r"p1" + "\t7\t2021-01-04 10:00:00",
             r"\\N" + "\tp2\t" + r"\N" + "\t" + r"\N",
             "\tp3\t1\t2021-01-04 10:00:00.25",
             r"t\tn\nr\r\q \\\\ é🚀" + " x\tp4\t0\t" + r"\N",
             r"\\." + "\tp5\t0\t" + r"\N",
             "COPY public.stocks (symbol, name) FROM stdin;\tp6\t0\t" + r"\N"]
    broken = ["short\tp7", "x\tp8\tmany\t" + r"\N", r"\x41" + "\tp9\t1\t" + r"\N", ""]
    lines = ["SET x = 1;", "", "COPY public.notes (text) FROM stdin;", "COPY public.posts (id, title) FROM stdin;", r"\.",
             "CREATE TABLE posts (id text);", 'COPY public.posts (post_text, "id", num_comments, created_at) FROM stdin;', *posts, *broken, r"\.",
             "COPY stocks (name, symbol) FROM stdin;", "Kraken\tKRKN", "Kraken\tKRKN", r"\.", "COPY public.comments (id) FROM stdin;", r"\."]
    (tmp_path / "dump.sql").write_text("\n".join(lines) + "\n")
    got = dumps.import_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "store")).collect()
    day = dt.datetime(2021, 1, 4, 10)
    assert sorted((r.id, r.text, r.num_comments, r.created_at) for r in got if r.table_name == "posts") == [
        ("p1", r"a\nb", 7, day), ("p2", r"\N", None, None), ("p3", "", 1, day.replace(microsecond=250000)),
        ("p4", "t\tn\nr\rq \\\\ é🚀 x", 0, None), ("p5", r"\.", 0, None),
        ("p6", "COPY public.stocks (symbol, name) FROM stdin;", 0, None)]
    assert [(r.symbol, r.name) for r in got if r.table_name != "posts"] == [("KRKN", "Kraken")] * 2
    store = Store(spark, str(tmp_path / "store"), Tables(spark, {}))
    assert store.read("posts").count() == 6 and store.read("comments").count() == 0
    aside = store.read(dumps.REJECTED).collect()
    assert {(r.table_name, r.line, r.reason) for r in aside} == {
        ("posts", line, reason) for line, reason in zip(broken, [
            "not 4 fields", "num_comments is no int", "characters written as numbers", "not 4 fields"], strict=True)}
