"""Text expressions: lower-casing, joining, word splitting and tokenizing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: everything but ASCII letters, digits and
# underscore, the same class as the regular expression \W without Unicode mode.
TOKEN_SEPARATOR = r"[^a-zA-Z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(col: Column | str) -> Column:
    """Full Unicode lower-casing, locale-free; NULL stays NULL."""
    return F.lower(_col(col))


def concat_text(*cols: Column | str, sep: str = " ") -> Column:
    """Join parts with ``sep``; NULL as soon as any part is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip NULL parts.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def split_on_spaces(col: Column | str) -> Column:
    """Cut at every U+0020; empty pieces are kept, an empty line is one empty word."""
    return F.split(_col(col), " ", -1)


def split_on_spaces_trimmed(col: Column | str) -> Column:
    """Like :func:`split_on_spaces` but empty pieces at the end of a line are
    dropped, except that an empty line still yields one empty word."""
    c = _col(col)
    trimmed = F.rtrim(c)
    return F.when((c != "") & (trimmed == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))


def tokenize(col: Column | str) -> Column:
    """Lower-case and cut at runs of non-word characters, dropping empty pieces."""
    pieces = F.split(F.lower(_col(col)), TOKEN_SEPARATOR, -1)
    return F.array_remove(pieces, "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay.

    A column expression for short lists (each token is compared with every
    entry); the feature jobs use MLlib's ``StopWordsRemover``, a hash-set
    lookup with the same result.
    """
    stops = sorted({w.lower() for w in stop_words})
    stop_array = F.array(*[F.lit(w) for w in stops]) if stops else F.array().cast("array<string>")
    return F.filter(_col(tokens), lambda x: ~F.array_contains(stop_array, F.lower(x)))
