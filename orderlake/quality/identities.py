"""Identity resolution: link customer ids to the same person using shared contact details."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components, link_by_shared_key

MIN_PHONE_DIGITS = 7


def email_key() -> Column:
    """Return the trimmed email with ASCII letters lowercased, or null if it has no ``@``."""
    normalized = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.col("email").contains("@"), normalized)


def phone_key() -> Column:
    """Return the phone number's digits, or null if it is too short or an all-zero placeholder."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    return F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``person_id`` by transitively matching emails and phones."""
    vertices = customers.withColumnRenamed("customer_id", "id").filter(
        F.col("id").isNotNull()
    )
    # Email keys contain an @ and phone keys do not, so the two cannot collide.
    contacts = vertices.select(
        "id", F.explode(F.array(email_key(), phone_key())).alias("key")
    )
    edges = link_by_shared_key(contacts.dropna())
    components = connected_components(vertices.select("id").distinct(), edges)
    return components.toDF("customer_id", "person_id", "group_size")
