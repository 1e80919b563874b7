"""Text expressions: the tokenizer and the message timestamp parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: ASCII control spaces plus every Unicode separator.
SPACE = r"\t\n\x0B\f\r\p{Z}"
# A token is a maximal run of letters, digits, underscore or apostrophe, or one
# other character that is not white space.
TOKEN_PATTERN = r"[\p{L}\p{N}_']+|[^" + SPACE + r"\p{L}\p{N}_']"
LETTERS_ONLY = r"^\p{L}+$"


def tokens(text: Column) -> Column:
    """Array of the lower-cased text's tokens, in text order (empty for empty text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def posted_timestamp(posted: Column) -> Column:
    """'Mon Apr 06 22:19:45 PDT 2009' as a timestamp of the given wall time (the
    zone and weekday are dropped, not applied); unparsable text gives NULL."""
    pattern = r"^\S+ (\S+ \d{1,2} \d{2}:\d{2}:\d{2}) \S+ (\d{4})$"
    core = F.regexp_extract(posted, pattern, 1)
    year = F.regexp_extract(posted, pattern, 2)
    text = F.when(core != "", F.concat_ws(" ", core, year))
    return F.try_to_timestamp(text, F.lit("MMM d HH:mm:ss yyyy"))
