"""Schemas for the shop's source documents, change feeds and silver tables."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Amounts are decimals from the silver layer onward, so sums are exact and order-independent.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

_TEXT = StringType()


def _struct(**fields) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ORDER_DOCUMENT = _struct(
    _id=_struct(oid=_TEXT),
    customer_id=_TEXT,
    items=ArrayType(
        _struct(product_id=_TEXT, quantity=IntegerType(), unit_price=DoubleType())
    ),
    order_date=_TEXT,
    order_id=_TEXT,
    shipping_date=_TEXT,
    status=_TEXT,
    total_amount=DoubleType(),
)

CUSTOMER_DOCUMENT = _struct(
    _id=_struct(oid=_TEXT),
    address=_struct(street=_TEXT, city=_TEXT, state=_TEXT, zip=_TEXT),
    customer_id=_TEXT,
    email=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    phone=_TEXT,
    registration_date=_TEXT,
)

SILVER_ORDER_LINE = _struct(
    order_id=_TEXT,
    customer_id=_TEXT,
    Product_id=_TEXT,
    quantity=IntegerType(),
    unit_price=MONEY,
    order_date=DateType(),
    shipping_date=DateType(),
    status=_TEXT,
    total_amount=MONEY,
    item_count=LongType(),
)

SILVER_CUSTOMER = _struct(
    customer_id=_TEXT,
    email=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    phone=_TEXT,
    street=_TEXT,
    city=_TEXT,
    state=_TEXT,
    zip=_TEXT,
    registration_date=DateType(),
)

EXPORT_LINE = _struct(line_id=LongType(), file_name=_TEXT, raw_line=_TEXT)

STATE_REGION = _struct(state=_TEXT, region=_TEXT)

# These cleaned fields form the deduplication key for orders. Documents have no update timestamp,
# so two that share an order_id but differ in any other key field count as separate orders.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "shipping_date",
    "status",
    "total_amount",
)

ADDRESS_FIELDS = ("street", "city", "state", "zip")


def get_body_schema(document_schema: StructType) -> StructType:
    """Return the document schema without its ``_id`` field."""
    return StructType([field for field in document_schema if field.name != "_id"])


def build_change_schema(document_schema: StructType) -> StructType:
    """Build the change feed event schema for a collection with the given document schema."""
    return _struct(
        change_id=LongType(),
        operation_type=_TEXT,
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        doc_oid=_TEXT,
        full_document=get_body_schema(document_schema),
    )
