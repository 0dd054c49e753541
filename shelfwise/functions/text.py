"""Title text: word tokens, title keys and stop-word filtering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.values import trimmed

# A token is a maximal run of ASCII letters, digits and underscore in the
# lower-cased text (the same tokens as splitting on the regex \W).
WORD_PATTERN = "[a-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """Lower-cased word tokens in order, repeats kept; null for null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), 0)


def tokens_sql(text_col: str) -> str:
    """The same tokens as a SQL expression, with an empty list for null text."""
    return f"coalesce(regexp_extract_all(lower(`{text_col}`), '{WORD_PATTERN}', 0), array())"


def title_key(text: Column | str) -> Column:
    """A title trimmed of white space at both ends and lower-cased; inner spaces are kept."""
    return F.lower(trimmed(text))
