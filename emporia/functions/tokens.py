"""Search tokens of item names and keyword queries.

After lower-casing, each Han character is one token and each maximal run of
other Unicode letters and decimal digits is one token; everything else
separates.  There is no other normalisation, so full-width letters stay
distinct from ASCII ones.  The pattern is Java regex syntax and runs inside
the JVM through ``regexp_extract_all``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters and digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Tokens of ``text`` in order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def token_set(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Distinct tokens of ``text``, sorted, so equal queries compare equal."""
    return F.array_sort(F.array_distinct(tokens(text, pattern)))


def matches_all(query_tokens: Column, text_tokens: Column) -> Column:
    """Every query token occurs in the text; a query without tokens matches nothing."""
    return (
        (F.size(query_tokens) > 0)
        & (F.size(F.array_except(query_tokens, F.coalesce(text_tokens, F.array().cast("array<string>")))) == 0)
    )
