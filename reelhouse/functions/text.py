"""Review text: tokenisation, stop-word removal and keyword tests.

Tokens follow the review job's rule: lower-case the text, drop trailing
whitespace, then split at every single whitespace character. Only the six
ASCII whitespace characters split; punctuation stays on its token and other
Unicode spaces (such as the no-break space) do not split. Leading and repeated
whitespace leaves empty tokens in place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a token boundary is made of: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-cased tokens split at single whitespace characters.

    ``' a  b '`` gives ``['', 'a', '', 'b']``, ``''`` gives ``['']``, text of
    whitespace only gives ``[]`` and NULL gives NULL.
    """
    text = _col(text)
    stripped = F.regexp_replace(F.lower(text), WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((F.length(stripped) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
    )


def token_count(text: Column | str) -> Column:
    """Number of tokens, NULL for NULL text."""
    return F.size(tokenize(text)).cast("int")


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or whitespace-only text."""
    text = _col(text)
    return text.isNull() | text.rlike("^" + WHITESPACE_CLASS + "*\\z")


def normalise_stop_words(words: Iterable[str | None]) -> list[str]:
    """Distinct lower-cased stop words, as the removal compares them."""
    return sorted({w.lower() for w in words if w is not None})


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Tokens without those whose lower case is a stop word; order and repeats kept."""
    words = normalise_stop_words(stop_words)
    tokens = _col(tokens)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def has_keyword(words: Column | str, keyword: str) -> Column:
    """Exact membership of ``keyword`` among the words; NULL words give NULL."""
    return F.array_contains(_col(words), keyword)


def mentions_keyword(text: Column | str, keyword: str) -> Column:
    """Same truth value as ``has_keyword(tokenize(text), keyword)`` without building the array.

    A token equals the keyword exactly when the lower-cased text holds the
    keyword between two token boundaries (start, end or a whitespace char).
    Valid for a keyword that is itself lower case and holds no whitespace.
    """
    if keyword != keyword.lower() or any(ch in keyword for ch in " \t\n\x0b\f\r"):
        raise ValueError("the fast keyword test needs a lower-case keyword without whitespace")
    pattern = "(^|" + WHITESPACE_CLASS + ")\\Q" + keyword + "\\E(" + WHITESPACE_CLASS + "|\\z)"
    return F.coalesce(F.lower(_col(text)).rlike(pattern), F.lit(False))


def to_flag(condition: Column) -> Column:
    """1 when the condition is true; 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
