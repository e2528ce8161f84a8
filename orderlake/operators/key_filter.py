"""Bloom filtering to avoid shuffling rows that cannot have a matching key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.scratch import materialize

MAX_WORDS = 1_000_000

_BITS_PER_KEY = 4
# A fingerprint uses 20 bits for the word index and 6 bits for each bit position in that word.
_FINGERPRINT_BITS = 20 + 6 * _BITS_PER_KEY


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a broadcast table of at most ``MAX_WORDS`` (index, bitmask) rows.

    There are no false negatives. The false positive rate is under 1% at four million keys and
    rises as the filter fills. It only selects the rows that go through an exact join or
    aggregation, so it never affects results. Null is treated as a regular key value.
    """

    fingerprint: Column
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], min_rows: int = 1) -> "KeyFilter":
        """Build a filter from the keys that appear in at least ``min_rows`` rows of ``df``."""
        # Cast so that a key hashes identically in DataFrames that use a wider or narrower type.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        fingerprint = F.shiftrightunsigned(key_hash, 64 - _FINGERPRINT_BITS)
        hashes = df.select(fingerprint.alias("_fingerprint"))
        if min_rows > 1:
            hashes = (
                hashes.groupBy("_fingerprint")
                .count()
                .filter(F.col("count") >= min_rows)
            )
        words = hashes.groupBy(_word().alias("_word")).agg(
            F.bit_or(_bits()).alias("_bits")
        )
        return cls(fingerprint, materialize(words))

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely absent."""
        hashed = df.withColumn("_fingerprint", self.fingerprint)
        joined = hashed.join(F.broadcast(self.words), _word() == F.col("_word"), "left")
        may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bits()) == _bits()
        return joined.withColumn(output_col, may_match).drop(
            "_fingerprint", "_word", "_bits"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        flagged = self.mark(df, "_passes")
        may_match = F.col("_passes")
        return flagged.filter(may_match).drop("_passes"), flagged.filter(
            ~may_match
        ).drop("_passes")


def _word() -> Column:
    return F.shiftrightunsigned("_fingerprint", 6 * _BITS_PER_KEY) % MAX_WORDS


def _bits() -> Column:
    bit_offsets = (
        f"int(shiftright(_fingerprint, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
