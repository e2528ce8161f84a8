"""Bucket a sortable column into ranges with similar row counts, without a global sort."""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.projection import with_computed_columns

_SAMPLES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class CutPoints:
    """Approximate quantiles of a struct column, stored as a sorted array literal.

    Using a literal keeps the ranges deterministic across passes and task retries. Structs compare
    field by field, nulls first. ``points`` holds the same cut points as parsed JSON objects.
    """

    values: Column
    points: Sequence[dict]

    @property
    def count(self) -> int:
        return len(self.points)

    @classmethod
    def sample(
        cls, df: DataFrame, sort_keys: Sequence[Column], rows: int, wanted: int
    ) -> list["CutPoints"]:
        """Pick about ``wanted`` cut points per sort key from one bounded sample of ``rows`` rows."""
        sample_size = wanted * _SAMPLES_PER_BOUNDARY
        stride = max(1, min(rows, sample_size) // wanted)
        names = [f"at_{i}" for i in range(len(sort_keys))]
        sampled = (
            df.sample(min(1.0, sample_size / max(rows, 1)), seed=0)
            .select(*sort_keys)
            .toDF(*names)
        )

        def collect_quantiles(name: str) -> Column:
            sorted_values = F.sort_array(F.collect_list(name))
            return F.filter(
                sorted_values, lambda _, index: (index + 1) % stride == 0
            ).alias(name)

        quantiles = sampled.limit(2 * sample_size).agg(*map(collect_quantiles, names))
        return [
            cls(
                F.sort_array(F.from_json(F.lit(json_str), field.dataType)),
                json.loads(json_str),
            )
            for json_str, field in zip(
                quantiles.select(*map(F.to_json, names)).first(), quantiles.schema
            )
        ]

    def with_range(self, df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
        """Add the range index: the number of cut points below ``sort_key``, or 0 if it is null.

        The binary search is unrolled into projections, which Spark compiles into one loop body.
        """
        search_df = df.withColumns({"_at": sort_key, "_passed": F.lit(0)})
        index = F.col("_passed")
        for bit in reversed(range(self.count.bit_length())):
            is_below = F.get(self.values, index + (2**bit - 1)) < F.col("_at")
            next_index = F.when(is_below, index + 2**bit).otherwise(index)
            search_df = search_df.withColumn("_passed", next_index)
        return with_computed_columns(search_df, **{output_col: index}).drop(
            "_at", "_passed"
        )

    def with_rank(
        self, df: DataFrame, value: Column, tiebreaker: Column, output_col: str
    ) -> DataFrame:
        """Like :meth:`with_range`, but for cut points with a single field named ``value``.

        A frequent value spans several ranges; the numeric ``tiebreaker`` distributes its rows over
        them. Searching unwrapped values is much faster than searching structs with a tiebreaker.
        """
        non_null = [point for point in self.points if point.get("value") is not None]
        null_count = self.count - len(non_null)
        point_counts = Counter(map(repr, non_null))
        unwrapped = CutPoints(
            F.slice(self.values["value"], null_count + 1, len(non_null)), non_null
        )
        frequencies = F.from_json(
            F.lit(str([point_counts[repr(point)] for point in non_null])), "array<int>"
        )
        index = F.col(output_col)
        tie_count = F.when(
            F.get(unwrapped.values, index) == value, F.get(frequencies, index)
        ).otherwise(0)
        rank = F.when(value.isNull(), F.pmod(tiebreaker, F.lit(null_count + 1)))
        rank = rank.otherwise(null_count + index + F.pmod(tiebreaker, tie_count + 1))
        return unwrapped.with_range(df, value, output_col).withColumn(output_col, rank)
