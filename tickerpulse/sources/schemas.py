"""Declared schemas of every table the jobs read or write.

Stored tables keep the column names of the relational store they mirror:
ids are short strings, labels are the text ``negative``, ``neutral`` or
``positive``, and creation times are UTC timestamps without a zone.
"""

from pyspark.sql import types as T

STRING = T.StringType()
LABEL_COLUMNS_POSTS = (
    "vader_score_title",
    "roberta_score_title",
    "vader_score_post_text",
    "roberta_score_post_text",
)
LABEL_COLUMNS_COMMENTS = ("vader_score_body", "roberta_score_body")

# Longest id and ticker the store accepts.
MAX_ID_LENGTH = 7
MAX_SYMBOL_LENGTH = 5


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


POSTS = _fields(
    ("id", STRING),
    ("title", STRING),
    ("post_text", STRING),
    ("author", STRING),
    ("num_comments", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
    *[(c, STRING) for c in LABEL_COLUMNS_POSTS],
)

COMMENTS = _fields(
    ("id", STRING),
    ("parent_id", STRING),
    ("author", STRING),
    ("body", STRING),
    ("created_at", T.TimestampNTZType()),
    *[(c, STRING) for c in LABEL_COLUMNS_COMMENTS],
)

STOCKS = _fields(("symbol", STRING), ("name", STRING))
COHORTS = _fields(("symbol", STRING), ("cohort", STRING))
LEXICON = _fields(("token", STRING), ("valence", T.DoubleType()))
MODIFIERS = _fields(("token", STRING), ("kind", STRING), ("amount", T.DoubleType()))
MODEL_TOKENS = _fields(("piece", STRING), ("piece_id", T.LongType()))
MODEL_WEIGHTS = _fields(("weight_id", T.LongType()), ("tensor", STRING), ("row_no", T.LongType()),
                        ("weights", T.ArrayType(T.DoubleType())))
XREF = _fields(("id", STRING), ("symbol", STRING))

DAILY_BARS = _fields(
    ("file_name", STRING),
    ("date", T.DateType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.LongType()),
)

# One per-ticker price file as delivered (CSV with a header row).
PRICE_CSV = _fields(
    ("Date", T.DateType()),
    ("Open", T.DoubleType()),
    ("High", T.DoubleType()),
    ("Low", T.DoubleType()),
    ("Close", T.DoubleType()),
    ("Volume", T.LongType()),
)

RAW_POSTS = _fields(
    ("id", STRING),
    ("author", STRING),
    ("title", STRING),
    ("selftext", STRING),
    ("num_comments", T.IntegerType()),
    ("created_utc", T.LongType()),
    ("retrieved_utc", T.LongType()),
    ("subreddit", STRING),
)

RAW_COMMENTS = _fields(
    ("id", STRING),
    ("link_id", STRING),
    ("parent_id", STRING),
    ("author", STRING),
    ("body", STRING),
    ("created_utc", T.LongType()),
    ("retrieved_utc", T.LongType()),
)

CLASS_SCORES = _fields(
    ("negative", T.DoubleType()),
    ("neutral", T.DoubleType()),
    ("positive", T.DoubleType()),
)

SCORE_RESULTS = _fields(
    ("id", STRING),
    ("text_column", STRING),
    ("model", STRING),
    ("scores", CLASS_SCORES),
    ("error", STRING),
    ("scored_at", T.TimestampNTZType()),
)

TABLES = {
    "posts": POSTS,
    "comments": COMMENTS,
    "stocks": STOCKS,
    "cohorts": COHORTS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "model_tokens": MODEL_TOKENS,
    "model_weights": MODEL_WEIGHTS,
    "posts_stocks_xref": XREF,
    "comments_stocks_xref": XREF,
    "daily_bars": DAILY_BARS,
    "raw_posts": RAW_POSTS,
    "raw_comments": RAW_COMMENTS,
    "score_results": SCORE_RESULTS,
}
