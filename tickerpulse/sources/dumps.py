"""Moving a project's relational database into the store, from its plain-text dump.

A dump names a table and its columns in a COPY line, followed by one line per
row and a line ``\\.``.  Those lines of the dump are few, so they are looked up
first; then all rows are read in parallel, each by the COPY line it belongs to.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.session import work_dir
from tickerpulse.sources import schemas
from tickerpulse.sources.store import Store
from tickerpulse.sources.tables import Tables

STORED = ("posts", "comments", "stocks", "posts_stocks_xref", "comments_stocks_xref")
COPY = r'^COPY (?:"?\w+"?\.)?"?(\w+)"? \(([^\t]*)\) FROM stdin;$'
END = r"\."
#: Escapes of single characters within a value; any other character after a backslash stands for itself.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
NUMERIC = r"\\([0-7]|x[0-9A-Fa-f])"
REJECTED = "rejected_dump_lines"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(place, line)`` of a file, or of a folder with its pieces in the order of their names; places sort as the lines do."""
    lines = spark.read.option("lineSep", "\n").text(path)
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("row"))
    return lines.select(place.alias("place"), F.col("value").alias("line"))


def copied_parts(lines: DataFrame) -> list[tuple]:
    """Table, columns, first and last place of each part of the dump that has rows."""
    marks = lines.where((F.col("line") == END) | F.col("line").rlike(COPY)).orderBy("place").toLocalIterator()
    parts, open_part = [], None
    for place, line in marks:
        if open_part and line == END:
            parts.append((*open_part, place))
            open_part = None
        elif not open_part and line != END:
            table, columns = re.match(COPY, line).groups()
            open_part = table, [c.strip().strip('"') for c in columns.split(",")], place
    return parts + ([(*open_part, None)] if open_part else [])


def unescaped(field: Column) -> Column:
    """The value that a field stands for."""
    def plain(part: Column) -> Column:
        for letter, character in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(character))
        return F.replace(part, F.lit("\\"), F.lit(""))

    return F.when(field != r"\N", F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def at_or_after(place: tuple, more: int) -> Column:
    """Whether a line is ``more`` lines after this place, or later."""
    file, start, row = place
    at = F.col("place")
    return (at.file_path > file) | ((at.file_path == file) & (
        (at.file_block_start > start) | ((at.file_block_start == start) & (at.row >= row + more))))


def part_rows(lines: DataFrame, table: str, columns: list[str], first: tuple, last: tuple | None) -> DataFrame:
    """The table's columns, and ``line`` and ``reason`` where a row can't be read."""
    rows = lines.where(at_or_after(first, 1))
    if last is not None:
        rows = rows.where(~at_or_after(last, 0))
    fields = F.split("line", "\t")
    values, misfits = [], []
    for field in schemas.TABLES[table].fields:
        text = unescaped(F.get(fields, F.lit(columns.index(field.name)))) if field.name in columns else F.lit(None).cast("string")
        value = text.try_cast(field.dataType)
        values.append(value.alias(field.name))
        misfits.append(F.when(text.isNotNull() & value.isNull(), f"{field.name} is no {field.dataType.simpleString()}"))
    reason = F.coalesce(F.when(F.size(fields) != len(columns), f"not {len(columns)} fields"),
                        F.when(F.replace("line", F.lit(r"\\"), F.lit(" ")).rlike(NUMERIC), "characters written as numbers"), *misfits)
    return rows.select(*values, "line", reason.alias("reason"))


def import_dump(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Publish a dump's posts, comments, tickers and tags as a store; returns the rows of all five tables.

    Lines that can't be read are in the store's table ``rejected_dump_lines``
    with their table and the reason.  Other statements and tables are ignored,
    columns that the dump lacks are NULL.
    """
    folder = work_dir(spark, "dump")
    numbered_lines(spark, path).write.parquet(folder)
    lines = spark.read.parquet(folder)
    parts = copied_parts(lines)
    store = Store(spark, store_dir or work_dir(spark, "store"), Tables(spark, {}))
    rejected = [spark.createDataFrame([], "table_name string, line string, reason string")]
    for table in STORED:
        empty = spark.createDataFrame([], schemas.TABLES[table]).select("*", F.lit("").alias("line"), F.lit("").alias("reason"))
        rows = reduce(DataFrame.unionByName, [part_rows(lines, *part) for part in parts if part[0] == table], empty)
        store.keep(table, lambda rows=rows: rows.where("reason IS NULL").drop("line", "reason"))
        rejected.append(rows.where("reason IS NOT NULL").select(F.lit(table).alias("table_name"), "line", "reason"))
    store.keep(REJECTED, lambda: reduce(DataFrame.unionByName, rejected))
    store.publish()
    return stored_rows({table: store.read(table) for table in STORED})


def stored_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all five tables in one; ``text`` is a post's or a comment's."""
    sides = []
    for name, table in tables.items():
        text = {"posts": "post_text", "comments": "body"}.get(name)
        named = {text: "text", f"vader_score_{text}": "vader_score_text", f"roberta_score_{text}": "roberta_score_text"}
        sides.append(table.withColumnsRenamed(named if text else {}).withColumn("table_name", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides).select(
        "table_name", "id", "symbol", "name", "parent_id", "title", "text", "author", "num_comments", "created_at",
        "vader_score_title", "roberta_score_title", "vader_score_text", "roberta_score_text")
