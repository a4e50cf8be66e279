"""Splitting text into words on single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Words of ``text`` split at every single space, as an array.

    Empty words between or before spaces are kept and trailing empty words are
    dropped; text of spaces only gives no words and empty text one empty word.
    Tabs and line breaks stay inside words; nothing is trimmed or case-folded.
    """
    stripped = F.regexp_replace(text, r" +\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
