"""Text normalization and fuzzy matching helpers for free-text names."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin letter to its ASCII base letter, based on its Unicode name.
_ACCENT_TO_ASCII = {
    letter: named[1].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if (named := re.match(r"LATIN SMALL LETTER (\w) WITH", unicodedata.name(letter)))
}


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and strip accents and non-alphanumeric characters; return null if empty."""
    unaccented = F.translate(
        F.lower(text), "".join(_ACCENT_TO_ASCII), "".join(_ACCENT_TO_ASCII.values())
    )
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""), F.lit(""))


def deletion_variant_hashes(word: Column) -> Column:
    """Return the distinct hashes of a word and all its single-character deletions.

    Two words share a hash if they differ by one deletion, insertion, substitution or adjacent
    transposition.
    """

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64(F.overlay(word, F.lit(""), position, F.lit(1)))

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(word) + 1), hash_deletion_variant)
    )
