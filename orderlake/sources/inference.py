"""Infer schemas for schemaless documents and conform the results to a declared schema."""

from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    VariantType,
)

from orderlake.functions import extended_json, variants
from orderlake.operators.projection import with_computed_columns
from orderlake.scratch import materialize
from orderlake.sources.exports import OK

OTHER_FIELDS = "_other_fields"

# Maps each object or array path to its member types. An array has a single member: its element.
_TypeTree = dict[str, dict[str, str]]
_ARRAY_ELEMENT = "[]"
# Values nested beyond this depth are stored as variants.
_MAX_DEPTH = 8

_IDENTIFIER_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]{0,254}\z"
_JSON_STRING_PATTERN = f'"{extended_json.STRING_BODY_PATTERN}"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def parse_unwrapped(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and a ``document`` variant without Extended JSON wrappers.

    Wrappers can appear at any depth and the schema is unknown, so they are stripped from the
    canonical JSON string, where whitespace and escaping cannot affect matching.
    """
    text_keys = "|".join(extended_json.TEXT_WRAPPERS)
    number_keys = "|".join(extended_json.NUMBER_WRAPPERS)
    text = F.when(
        variants.is_json_object(F.col("raw_line")),
        F.to_json(F.try_parse_json("raw_line")),
    )
    text = F.regexp_replace(
        text, rf'\{{"\$(?:{number_keys})":"({_JSON_NUMBER_PATTERN})"\}}', "$1"
    )
    text = F.regexp_replace(
        text, rf'\{{"\$(?:{text_keys}|{number_keys})":({_JSON_STRING_PATTERN})\}}', "$1"
    )
    text = F.regexp_replace(
        text, rf'\{{"\$oid":({_JSON_STRING_PATTERN})\}}', '{"oid":$1}'
    )
    is_object = variants.members(F.col("document")).isNotNull()
    return with_computed_columns(lines, document=F.try_parse_json(text)).withColumns(
        {
            "outcome": F.when(is_object, OK).otherwise("malformed"),
            "raw_line": F.when(~is_object, F.col("raw_line")),
        }
    )


def to_columns(
    documents: DataFrame, declared_schema: StructType, max_fields: int = 500
) -> DataFrame:
    """Losslessly expand each ``document`` into typed columns inferred from all documents.

    Every field in ``declared_schema`` gets a column, as do the ``max_fields`` most frequent other
    fields. The rest, including those with invalid or colliding column names, go into the
    ``_other_fields`` map. Nested objects with such names, or keyed by ids, remain variants.
    """
    fields = variants.members(F.col("document"))
    field_stats = _profile_fields(
        documents.select(F.lit("").alias("parent"), F.explode(fields))
    )
    is_declared = F.col("key").isin(declared_schema.names)
    ranked_fields = field_stats.filter("is_plain").orderBy(
        F.desc(is_declared), F.desc("uses"), "key"
    )
    canonical_names = {name.lower(): name for name in declared_schema.names}
    root_types = {}
    for row in ranked_fields.limit(len(declared_schema) + max_fields).collect():
        lower_key = row.key.lower()
        if (
            lower_key != OTHER_FIELDS
            and canonical_names.setdefault(lower_key, row.key) == row.key
        ):
            root_types[row.key] = row.kind
    type_tree = {"": root_types} | _infer_nested_types(
        documents, root_types, max_fields
    )
    types = {
        field.name: field.dataType
        for field in (*declared_schema, *_build_struct_type("", type_tree))
    }
    schema = StructType(
        [StructField(name, types[name]) for name in sorted(types, key=str.lower)]
    )
    other_fields = F.map_filter(fields, lambda key, _: ~key.isin(schema.names)).alias(
        OTHER_FIELDS
    )
    typed_df = documents.select(
        F.col("document").cast(schema).alias("typed"), other_fields
    )
    return typed_df.select("typed.*", OTHER_FIELDS)


def _profile_fields(members: DataFrame) -> DataFrame:
    """Compute the count and type of each ``parent`` and ``key``, ignoring nested contents."""
    value = F.col("value")
    shallow_value = (
        F.when(variants.members(value).isNotNull(), F.parse_json(F.lit("{}")))
        .when(
            variants.get_variant_elements(value).isNotNull(), F.parse_json(F.lit("[]"))
        )
        .otherwise(value)
    )
    field_stats = members.groupBy("parent", "key").agg(
        F.count("*").alias("uses"), F.schema_of_variant_agg(shallow_value).alias("kind")
    )
    return field_stats.withColumn("is_plain", F.col("key").rlike(_IDENTIFIER_PATTERN))


def _infer_nested_types(
    documents: DataFrame, root_types: dict[str, str], max_fields: int
) -> _TypeTree:
    """Infer nested field types breadth first.

    Keys are counted in Spark, and at most ``max_fields`` per level are collected to the driver.
    """
    value = F.col("value")
    path = F.concat_ws(".", "parent", "key")
    root_members = F.explode(variants.members(F.col("document")))
    members = documents.select(F.lit("").alias("parent"), root_members)
    entries = F.coalesce(
        F.map_entries(variants.members(value)),
        F.transform(
            variants.get_variant_elements(value),
            lambda element: F.struct(
                F.lit(_ARRAY_ELEMENT).alias("key"), element.alias("value")
            ),
        ),
    )
    type_tree, level = {}, {"": root_types}
    for _ in range(_MAX_DEPTH):
        container_paths = [
            f"{parent}.{key}"
            for parent, field_types in level.items()
            for key, type_name in field_types.items()
            if type_name.startswith(("OBJECT", "ARRAY"))
        ]
        if not container_paths:
            break
        containers = members.filter(path.isin(container_paths))
        members = containers.select(path.alias("parent"), F.inline(entries))
        field_stats = materialize(_profile_fields(members))
        is_valid_name = F.col("is_plain") | (F.col("key") == _ARRAY_ELEMENT)
        name_count = F.count_distinct(F.when(is_valid_name, F.lower("key")))
        widths = field_stats.groupBy("parent").agg(
            F.count("*").alias("width"), name_count.alias("names")
        )
        candidates = sorted(
            widths.filter("width = names").select("width", "parent").collect()
        )
        running_totals = accumulate(width for width, _ in candidates)
        selected_paths = [
            parent
            for (_, parent), total in zip(candidates, running_totals)
            if total <= max_fields
        ]
        level = {parent: {} for parent in selected_paths}
        for row in field_stats.filter(F.col("parent").isin(selected_paths)).collect():
            level[row.parent][row.key] = row.kind
        type_tree |= level
    return type_tree


def _build_struct_type(path: str, type_tree: _TypeTree) -> StructType:
    field_types = sorted(type_tree[path].items())
    return StructType(
        [
            StructField(key, _resolve_data_type(f"{path}.{key}", t, type_tree))
            for key, t in field_types
        ]
    )


def _resolve_data_type(path: str, type_name: str, type_tree: _TypeTree) -> DataType:
    """Resolve a Spark type, using double for fractional numbers and variant if not inferred."""
    if path in type_tree:
        nested_schema = _build_struct_type(path, type_tree)
        return (
            ArrayType(nested_schema[_ARRAY_ELEMENT].dataType)
            if type_name.startswith("ARRAY")
            else nested_schema
        )
    if type_name.startswith(("OBJECT", "ARRAY", "VOID")):
        return VariantType()
    scalar_type = DataType.fromDDL(type_name)
    return (
        DoubleType()
        if isinstance(scalar_type, DecimalType) and scalar_type.scale > 0
        else scalar_type
    )


def conform_to_schema(bronze_df: DataFrame, schema: StructType) -> DataFrame:
    """Recursively select and cast the declared fields; missing or uncastable values become null."""
    return bronze_df.select(*_project_declared_fields(F.col, bronze_df.schema, schema))


def _project_declared_fields(
    get_field: Callable[[str], Column],
    source_schema: StructType,
    target_schema: StructType,
) -> Iterator[Column]:
    for name, target_type in ((field.name, field.dataType) for field in target_schema):
        if name in source_schema.names:
            yield _cast_value(
                get_field(name), source_schema[name].dataType, target_type
            ).alias(name)
        else:
            yield F.lit(None).cast(target_type).alias(name)


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = _project_declared_fields(value.getField, source_type, target_type)
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda x: _cast_value(x, source_type.elementType, target_type.elementType),
        )
    variant_object = F.to_variant_object(F.struct(value.alias("value")))
    return variants.get_variant_field(variant_object, "value").try_cast(target_type)


def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count for each column of a table."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )
        for name, dtype in df.dtypes
    )
    stats_df = df.agg(F.array(*column_stats).alias("columns"))
    return stats_df.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
