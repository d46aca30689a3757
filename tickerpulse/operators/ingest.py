"""Turning archived feed rows into stored posts and comments.

Feeds arrive with repeats (re-crawls of an id, later fetches with more
comments), malformed ids and rows of other forums.  The rules:

* a row is usable when its id has 1 to 7 characters and its creation time
  is present; other rows are quarantined with a reason, never dropped silently;
* among usable rows of one id the first fetched (smallest ``retrieved_utc``)
  wins, and an id already stored is skipped, so appending is idempotent;
* a comment is stored under its post, whatever its reply depth.

De-duplication is a grouped ``min`` over a struct led by the fetch time, a
map-side partial aggregate: an id repeated millions of times collapses in
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.time import epoch_bounds, epoch_day, epoch_to_utc
from tickerpulse.session import ensure_checkpoint_dir
from tickerpulse.sources.schemas import (
    LABEL_COLUMNS_COMMENTS,
    LABEL_COLUMNS_POSTS,
    MAX_ID_LENGTH,
)

DEFAULT_FORUM = "stockpit"


# --------------------------------------------------------------------------- row checks

def usable_id(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) >= 1) & (F.length(c) <= MAX_ID_LENGTH)


def rejection_reason(id_col: Column, time_col: Column) -> Column:
    """First failing check of a feed row, NULL when it passes."""
    return (F.when(id_col.isNull(), F.lit("missing_id"))
            .when((F.length(id_col) < 1) | (F.length(id_col) > MAX_ID_LENGTH), F.lit("bad_id"))
            .when(time_col.isNull(), F.lit("missing_time")))


def quarantine_posts(raw_posts: DataFrame) -> DataFrame:
    """Every raw post row failing a check, with all its columns and the reason."""
    reason = rejection_reason(F.col("id"), F.col("created_utc"))
    return (raw_posts.withColumn("reason", reason).where(F.col("reason").isNotNull()))


def quarantine_comments(raw_comments: DataFrame, flattened: DataFrame) -> DataFrame:
    """Every raw comment row failing a check, including comments whose post is unknown."""
    reason = rejection_reason(F.col("id"), F.col("created_utc"))
    resolved = flattened.select(F.col("id").alias("_fid"), F.col("post_id").alias("_post"))
    checked = raw_comments.withColumn("_reason", reason)
    joined = checked.join(resolved, checked["id"] == resolved["_fid"], "left")
    final = F.coalesce(F.col("_reason"), F.when(F.col("_post").isNull(), F.lit("unresolved_post")))
    return (joined.withColumn("reason", final).where(F.col("reason").isNotNull())
            .select(*raw_comments.columns, "reason"))


def first_fetched(rows: DataFrame, key: str = "id", order: str = "retrieved_utc") -> DataFrame:
    """One row per ``key``: the one with the smallest ``order`` (ties broken by the other columns)."""
    rest = [c for c in rows.columns if c not in (key, order)]
    return (rows.groupBy(key)
            .agg(F.min(F.struct(order, *rest)).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in (order, *rest)])
            .select(*rows.columns))


def null_deleted_author(c: Column) -> Column:
    return F.when(c != "[deleted]", c)


# --------------------------------------------------------------------------- posts

def valid_posts(raw_posts: DataFrame, forum: str = DEFAULT_FORUM, start=None, end=None) -> DataFrame:
    """Usable rows of one forum, optionally inside ``[start, end)`` (UTC) by creation time."""
    ok = usable_id(F.col("id")) & F.col("created_utc").isNotNull() & (F.col("subreddit") == forum)
    if start is not None:
        lo, hi = epoch_bounds(start, end)
        ok = ok & (F.col("created_utc") >= lo) & (F.col("created_utc") < hi)
    return raw_posts.where(ok)


def as_stored_posts(rows: DataFrame) -> DataFrame:
    """Feed columns to the stored post layout; labels start empty."""
    return rows.select(
        "id", "title", F.col("selftext").alias("post_text"),
        null_deleted_author(F.col("author")).alias("author"), "num_comments",
        epoch_to_utc("created_utc").alias("created_at"),
        *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS_POSTS])


def new_posts(raw_posts: DataFrame, stored_posts: DataFrame, forum: str = DEFAULT_FORUM,
              start=None, end=None) -> DataFrame:
    """Posts of the feed not yet stored, one per id, ready to append."""
    winners = first_fetched(valid_posts(raw_posts, forum, start, end))
    stored_ids = stored_posts.select("id").where(F.col("id").isNotNull())
    return as_stored_posts(winners.join(stored_ids, "id", "left_anti"))


def first_posts_per_day(raw_posts: DataFrame, forum: str = DEFAULT_FORUM, limit: int = 10) -> DataFrame:
    """The earliest ``limit`` posts of each UTC day (by time, then id).

    The filter on ``row_number`` lets Spark cut each day to ``limit`` rows in
    every task before the shuffle, so a busy day costs no more than a quiet one.
    """
    winners = first_fetched(valid_posts(raw_posts, forum).select("id", "created_utc", "retrieved_utc"))
    day = epoch_day("created_utc")
    ranked = winners.select(day.alias("created_date"), "id", "created_utc").withColumn(
        "day_rank", F.row_number().over(Window.partitionBy("created_date").orderBy("created_utc", "id")))
    return (ranked.where(F.col("day_rank") <= limit)
            .select("created_date", "day_rank", "id", epoch_to_utc("created_utc").alias("created_at")))


def unscored_posts(posts: DataFrame) -> DataFrame:
    """Posts still waiting for scoring (no lexicon title label); work them oldest first."""
    return posts.where(F.col("vader_score_title").isNull()).select("id", "title", "post_text", "created_at")


# --------------------------------------------------------------------------- comments

def commented_posts(comments: DataFrame) -> DataFrame:
    """Distinct post ids that have at least one stored comment (pre-aggregated)."""
    return (comments.select(F.col("parent_id").alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def posts_missing_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Stored posts claiming comments with none stored: the comment collector's backlog."""
    return (posts.where(F.col("num_comments") > 0).select("id", "num_comments")
            .join(commented_posts(comments), "id", "left_anti"))


def _direct_post(link_id: Column, parent_id: Column) -> Column:
    return (F.when(link_id.isNotNull(), F.regexp_replace(link_id, r"^t3_", ""))
            .when(parent_id.startswith("t3_"), F.regexp_replace(parent_id, r"^t3_", "")))


def _parent_comment(parent_id: Column) -> Column:
    return F.regexp_replace(parent_id, r"^t1_", "")


def resolve_pointers(state: DataFrame) -> DataFrame:
    """Follow ``ptr`` links until each row reaches a row with a known ``post``.

    ``state`` has ``id, post, ptr``: a row with ``post`` set is resolved; a
    row with only ``ptr`` points at its parent.  Each round a pending row
    either takes its target's post or jumps to its target's pointer, so
    chains of any depth finish in about log2(depth) rounds (pointer jumping).
    A pointer to an absent id ends with NULL.  When a round resolves nothing,
    every pending row lies on or leads into a cycle and also ends with NULL.
    What a round changes is checkpointed to the shared folder, which cuts the
    lineage; resolved rows aren't written again.
    """
    ensure_checkpoint_dir(state.sparkSession)
    state = state.select("id", "post", F.when(F.col("post").isNull(), F.col("ptr")).alias("ptr")).checkpoint()
    pending = F.col("post").isNull() & F.col("ptr").isNotNull()
    done, active = state.where(~pending), state.where(pending)
    left = active.count()
    while left:
        target = done.unionByName(active).select(F.col("id").alias("t_id"), F.col("post").alias("t_post"), F.col("ptr").alias("t_ptr"))
        stepped = active.join(target, active["ptr"] == target["t_id"], "left").select(
            "id", F.col("t_post").alias("post"),
            F.when(F.col("t_post").isNull() & F.col("t_id").isNotNull(), F.col("t_ptr")).alias("ptr")).checkpoint()
        done, active = done.unionByName(stepped.where(~pending)), stepped.where(pending)
        now = active.count()
        if now == left:
            break
        left = now
    return done.select("id", F.col("post").alias("post_id")).unionByName(active.select("id", F.lit(None).cast("string").alias("post_id")))


def pointers(rows: DataFrame) -> DataFrame:
    """``id, post, ptr`` of feed rows: the post where a row names it, and the comment that it replies to."""
    return rows.select("id", _direct_post(F.col("link_id"), F.col("parent_id")).alias("post"), _parent_comment(F.col("parent_id")).alias("ptr"))


def flatten_comments(raw_comments: DataFrame) -> DataFrame:
    """One row per distinct comment id with the id of the post it belongs to.

    The first-fetched row of each id is used.  ``link_id`` names the post
    directly; otherwise a ``t3_`` parent is the post and a ``t1_`` parent is
    followed through any number of reply levels.
    """
    nodes = first_fetched(raw_comments.where(F.col("id").isNotNull()))
    resolved = resolve_pointers(pointers(nodes))
    return (nodes.join(resolved, "id")
            .select("id", "post_id", null_deleted_author(F.col("author")).alias("author"), "body",
                    epoch_to_utc("created_utc").alias("created_at")))


def resolve_rows(rows: DataFrame, flattened: DataFrame) -> DataFrame:
    """Each feed row's post: its own link, else its parent comment's resolved post."""
    parents = flattened.select(F.col("id").alias("_pid"), F.col("post_id").alias("_ppost"))
    direct = _direct_post(F.col("link_id"), F.col("parent_id"))
    with_direct = rows.withColumn("_direct", direct).withColumn(
        "_parent", F.when(F.col("_direct").isNull(), _parent_comment(F.col("parent_id"))))
    joined = with_direct.join(parents, with_direct["_parent"] == parents["_pid"], "left")
    return (joined.withColumn("post_id", F.coalesce("_direct", "_ppost"))
            .drop("_direct", "_parent", "_pid", "_ppost"))


def valid_comments(raw_comments: DataFrame) -> DataFrame:
    return raw_comments.where(usable_id(F.col("id")) & F.col("created_utc").isNotNull())


def as_stored_comments(rows: DataFrame) -> DataFrame:
    return rows.select(
        "id", F.col("post_id").alias("parent_id"),
        null_deleted_author(F.col("author")).alias("author"), "body",
        epoch_to_utc("created_utc").alias("created_at"),
        *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS_COMMENTS])


def new_comments(raw_comments: DataFrame, posts: DataFrame, comments: DataFrame,
                 flattened: DataFrame | None = None) -> DataFrame:
    """Feed comments of posts that claim comments but have none stored, not yet stored.

    Of rows that share an id, the first fetched one that belongs to such a post is taken.
    """
    flattened = flatten_comments(raw_comments) if flattened is None else flattened
    resolved = resolve_rows(valid_comments(raw_comments), flattened)
    backlog = posts_missing_comments(posts, comments).select(F.col("id").alias("post_id"))
    stored = comments.select("id").where(F.col("id").isNotNull())
    wanted = resolved.join(backlog, "post_id", "left_semi").join(stored, "id", "left_anti")
    return as_stored_comments(first_fetched(wanted))
