"""Column expressions on texts that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space that separates words: blank, tab, line feed, vertical
# tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def single_spaced(text: Column) -> Column:
    """Every run of white space replaced by one blank; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def word_count(text: Column) -> Column:
    """Runs of characters other than white space, as a long; 0 for a null text."""
    words = trimmed(F.coalesce(text, F.lit("")))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, SPACE_RUN))).cast("long")
