"""Data profiling for table columns and the fields of schemaless JSON exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import variants
from orderlake.functions.aggregates import zero_if_null
from orderlake.operators.projection import with_computed_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, min, max and mode per column in one pass.

    The data is unpivoted and counted by column and value. Each data type has its own struct
    field, so values keep their native sort order and are only cast to string at the end.
    """
    data_types = sorted({dtype for _, dtype in df.dtypes})
    slots = [f"slot_{i}" for i in range(len(data_types))]

    def build_cell(name: str, dtype: str) -> Column:
        typed_values = (
            F.col(name) if t == dtype else F.lit(None).cast(t) for t in data_types
        )
        slot_cols = (value.alias(slot) for value, slot in zip(typed_values, slots))
        return F.struct(F.lit(name).alias("column_name"), *slot_cols)

    def to_string(value: Column) -> Column:
        return F.coalesce(*(value[slot].cast("string") for slot in slots))

    # Add a zero-weight row of nulls so every column is reported even if the DataFrame is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_weight")
    )
    weighted_df = df.withColumn("_weight", F.lit(1)).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    cells = weighted_df.select(
        "_weight", F.inline(F.array(*(build_cell(*field) for field in df.dtypes)))
    )
    value_counts = cells.groupBy("column_name", *slots).agg(
        F.sum("_weight").alias("rows")
    )

    has_value = F.greatest(F.lit(False), *(F.col(slot).isNotNull() for slot in slots))
    value = F.when(has_value, F.struct(*slots))
    row_count = F.col("rows")
    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(~has_value, row_count)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        to_string(F.min(value)).alias("min_value"),
        to_string(F.max(value)).alias("max_value"),
        to_string(
            F.min_by(value, F.when(has_value, F.struct(-row_count, *slots)))
        ).alias("top_value"),
        zero_if_null(F.max(F.when(has_value, row_count))).alias("top_count"),
    )


def field_census(export_lines: DataFrame) -> DataFrame:
    """Count occurrences of each field path and JSON type in an export's JSON objects.

    Paths use dot notation and mark array elements with ``[]``. Most lines share their structure
    with many others, so lines are grouped by shape and each shape is traversed only once.
    """
    line = F.col("raw_line")
    shapes = (
        export_lines.filter(variants.is_json_object(line))
        .groupBy(variants.mask_json_values(line).alias("shape"))
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    max_depth = F.regexp_count("shape", F.lit(r"[\[{]"))
    paths_df = with_computed_columns(
        shapes, found=_flatten_field_paths(F.parse_json("shape"), max_depth)
    )
    # Explode all paths to count values, followed by the distinct paths to count each line once.
    exploded_df = paths_df.withColumn("values", F.size("found")).select(
        "*",
        F.posexplode(F.concat("found", F.array_distinct("found"))).alias(
            "position", "field"
        ),
    )
    is_value = F.col("position") < F.col("values")
    line_count = F.col("lines")
    field_counts = exploded_df.groupBy("field").agg(
        F.sum(F.when(is_value, line_count)).alias("value_count"),
        F.sum(F.when(~is_value, line_count)).alias("line_count"),
        F.min("first_line_id").alias("first_line_id"),
    )
    parts = F.split("field", r"\.", 2)
    field_cols = parts[1].alias("field_path"), parts[0].alias("json_type")
    return field_counts.select(*field_cols, *field_counts.columns[1:])


def _flatten_field_paths(root: Column, max_depth: Column) -> Column:
    """List a typed path such as ``number.items[].quantity`` per nested value, breadth first."""

    def visit_level(state: Column, _level: Column) -> Column:
        nodes = state["nodes"]
        paths = F.transform(
            nodes, lambda n: F.concat(variants.json_type(n["value"]), n["path"])
        )
        next_state = _traversal_state(
            F.flatten(F.transform(nodes, _children)), F.concat(state["found"], paths)
        )
        return F.when(F.size(nodes) == 0, state).otherwise(next_state)

    initial_state = _traversal_state(
        _children(_node(F.lit(""), root)), F.array().cast("array<string>")
    )
    return F.aggregate(F.sequence(F.lit(1), max_depth), initial_state, visit_level)[
        "found"
    ]


def _children(node: Column) -> Column:
    path, value = node["path"], node["value"]
    object_children = F.transform(
        F.map_entries(variants.members(value)),
        lambda entry: _node(F.concat(path, F.lit("."), entry["key"]), entry["value"]),
    )
    array_children = F.transform(
        variants.get_variant_elements(value),
        lambda element: _node(F.concat(path, F.lit("[]")), element),
    )
    return F.coalesce(object_children, array_children, F.array())


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _traversal_state(nodes: Column, visited_paths: Column) -> Column:
    return F.struct(nodes.alias("nodes"), visited_paths.alias("found"))
