"""String helpers for fuzzy name matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, translate


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trigrams(text: Column | str) -> Column:
    """Extract the distinct code point trigrams from a string in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))
