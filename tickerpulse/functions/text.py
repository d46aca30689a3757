"""Text expressions: link masking and ticker mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A piece (text split on single spaces) that begins with "http" becomes "http".
_LINK_PIECE = r"(?<![^ ])http[^ ]*"

# A maximal run of ASCII letters with no letter or digit on either side,
# optionally with a "$" directly before it.
_MENTION = r"(\$?)(?<![A-Za-z0-9])[A-Za-z]+(?![A-Za-z0-9])"


def mask_urls(text: Column | str) -> Column:
    """Replace every space-delimited piece starting with lower-case ``http`` by ``http``.

    Only the space character splits pieces: tabs and newlines stay inside a
    piece, so a link, a newline and a word become just ``http``.  NULL stays
    NULL; masking twice equals masking once.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, _LINK_PIECE, "http")


def mention_keys(text: Column | str) -> Column:
    """Distinct ticker keys a text may name, as an array of strings.

    A plain letter run keeps its case (it must equal a ticker exactly); a run
    with a ``$`` before it is upper-cased, since ``$krkn`` names KRKN.  The
    caller joins the keys to the ticker table.  NULL text gives an empty array.
    """
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_MENTION), 0)
    keys = F.transform(
        runs, lambda r: F.when(r.startswith("$"), F.upper(F.regexp_replace(r, r"^\$", ""))).otherwise(r))
    return F.array_distinct(keys)


def distinct_words(texts: list[Column], kept: list[str]) -> Column:
    """The distinct lower-case words of all texts together.

    Words lie between spaces, tabs and line breaks.  Those not in ``kept`` lose
    the ASCII punctuation at their ends.
    """
    pieces = F.split(F.lower(F.concat_ws(" ", *texts)), "[ \t\r\n]+")
    bare = F.transform(pieces, lambda p: F.when(p.isin(kept), p).otherwise(F.regexp_replace(p, r"^\p{Punct}+|\p{Punct}+$", "")))
    return F.array_remove(F.array_distinct(bare), "")
