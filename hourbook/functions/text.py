"""Text normalization and tokenization for event titles and bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from hourbook.functions import ColumnOrName

# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def event_text(title: ColumnOrName, body: ColumnOrName) -> Column:
    """Concatenate title and body with a space to form the classifier's input text. Null if the title is null."""
    return concat(title, lit(" "), coalesce(body, lit("")))


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, preserving order. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def normalize_title(title: ColumnOrName) -> Column:
    """Lowercase and trim a title and collapse repeated spaces, so that retyped titles match."""
    return regexp_replace(trim(lower(title)), " {2,}", " ")
