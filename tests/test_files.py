import datetime as dt
import json

from tickerpulse.sources import files, schemas


def test_json_feed_keeps_texts_and_sets_bad_lines_aside(spark, tmp_path):
    # Invented posts, one with every awkward character, and two lines that are no records.
    text = 'a "quote" \\ tab\t line\nbreak \U0001F680 é'
    good = {"extra": [1], "id": "p1", "selftext": text, "num_comments": 3, "created_utc": 1609459200}
    empty = {"id": "p2", "selftext": "", "author": "[deleted]"}
    lines = [json.dumps(good), json.dumps(empty), json.dumps(empty, ensure_ascii=False), "", "{broken", '{"num_comments": "many"}']
    (tmp_path / "posts.json").write_text("\n".join(lines))
    got = files.read_json_feed(spark, str(tmp_path), schemas.RAW_POSTS).collect()
    assert sorted((r.id, r.selftext, r.num_comments, r.author) for r in got) == [
        ("p1", text, 3, None)] + [("p2", "", None, "[deleted]")] * 2
    bad = files.rejected_json_lines(spark, str(tmp_path), schemas.RAW_POSTS).collect()
    assert sorted((r.file_name, r.line) for r in bad) == [("posts.json", lines[5]), ("posts.json", "{broken")]


def test_price_files_are_read_by_ticker(spark, tmp_path):
    # Invented prices: a repeated line, a whole number, a line cut short and a file of another name.
    head = "Date,Open,High,Low,Close,Volume\n"
    (tmp_path / "abc_us_d.csv").write_text(head + "2021-01-04,38,39.5,37,38.25,1000\n" * 2 + "2021-01-05,1\nx,1,1,1,1,1\n")
    (tmp_path / "notes.csv").write_text(head + "2021-01-04,1,1,1,1,1\n")
    got = [tuple(r) for r in files.read_price_files(spark, str(tmp_path)).collect()]
    assert got == [("ABC", dt.date(2021, 1, 4), 38.0, 39.5, 37.0, 38.25, 1000)]
    assert {r.line for r in files.rejected_price_lines(spark, str(tmp_path)).collect()} == {"2021-01-05,1", "x,1,1,1,1,1"}
