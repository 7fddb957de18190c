"""Column helpers for post text: tokens, analysed text, name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: an upper-case initial with its period, a run of letters with inner
# apostrophes (' or ’), or any other single non-space character. Ordered
# alternation equals maximal munch here: the initial only matches when a period
# follows, where the letter run would stop after one letter.
TOKEN_PATTERN = r"\p{Lu}\.|\p{L}+(?:['’]\p{L}+)*|[^\s\p{L}]"

# The same token with the whitespace run before it as group 1 and the token as
# group 2, so a token range can be re-assembled into exactly the text it spans.
GAP_TOKEN_PATTERN = r"(?U)(\s*)(" + TOKEN_PATTERN + ")"

# A final possessive, dropped before comparing a span with a dictionary name.
POSSESSIVE_PATTERN = r"['’]s$"


def tokens(text: Column) -> Column:
    """Tokens of ``text`` as ``array<string>``, in order."""
    return F.regexp_extract_all(text, F.lit(GAP_TOKEN_PATTERN), 2)


def token_gaps(text: Column) -> Column:
    """Whitespace before each token (aligned with :func:`tokens`)."""
    return F.regexp_extract_all(text, F.lit(GAP_TOKEN_PATTERN), 1)


def post_text(message: Column, description: Column, sep: str = " ") -> Column:
    """Analysed text of a post: message, ``sep``, description, nothing trimmed."""
    return F.concat(message, F.lit(sep), description)


def drop_possessive(span: Column) -> Column:
    return F.regexp_replace(span, POSSESSIVE_PATTERN, "")


def normalize_name(raw: Column) -> Column:
    """Normalised person name: remove every ’s, then every 'J. ', then every 's.

    The replacements are unanchored and case-sensitive, so 'O.J. Simpson'
    becomes 'O.Simpson'; this keeps counts comparable with the original report.
    """
    return F.replace(F.replace(F.replace(raw, F.lit("’s"), F.lit("")),
                               F.lit("J. "), F.lit("")), F.lit("'s"), F.lit(""))


def link_host(link: Column) -> Column:
    """Host of a URL: after '://' up to '/', '?' or the end; lower-cased, one 'www.' dropped."""
    host = F.lower(F.regexp_extract(link, r"://([^/?]*)", 1))
    return F.regexp_replace(host, r"^www\.", "")


def terms(text: Column) -> Column:
    """Lower-cased words of more than one letter, without a final possessive, in order."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+(?:['’]\p{L}+)*"), 0)
    return F.filter(F.transform(words, drop_possessive), lambda w: F.length(w) > 1)


def indices(arr: Column) -> Column:
    """0-based positions of an array (empty for an empty array)."""
    return F.when(F.size(arr) > 0, F.sequence(F.lit(0), F.size(arr) - 1)) \
        .otherwise(F.array().cast("array<int>"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")
