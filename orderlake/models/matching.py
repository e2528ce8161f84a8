"""Probabilistic record linkage of duplicate customer ids, even without a shared email or phone.

Blocking replaces pairwise comparison. Each record generates signatures (blocking keys), such as its
first name plus a spelling variant of its last name, and ids that share a signature form a candidate
group. The match odds compare how often true duplicates agree on that signature with the expected
number of chance matches, given each value's frequency (following Fellegi and Sunter, JASA 1969).
A common name or an office phone is weak evidence; a rare name at one address is strong evidence.

The match rate of each rule, and the rate at which duplicates share a contact, are estimated from
all groups by expectation-maximization (EM). Explicit priors stabilize estimates on small tables.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import safe_divide
from orderlake.functions.text import normalize_text, deletion_variant_hashes
from orderlake.operators.components import connected_components
from orderlake.operators.skew import KeySet, salted_join
from orderlake.quality.identities import email_key, phone_key
from orderlake.scratch import materialize

# Prior strength, expressed as pseudo-counts of observed customers and duplicates.
PRIOR_CUSTOMERS, PRIOR_DUPLICATES = 1_000, 20
PRIOR_CONTACT_SHARE = 0.5

_CONTACT_FIELDS = ("email", "phone")
_MATCH_FIELDS = ("first", "last", "street_in_zip", "street_in_city", *_CONTACT_FIELDS)
_FIT_ITERATIONS = 200


@dataclass(frozen=True)
class MatchRule:
    """A rule requiring an exact match on the ``equal`` fields and a fuzzy match on ``similar``.

    Records must also differ in ``varying``; otherwise a stricter rule handles them. ``prior`` is
    the expected fraction of ids with a duplicate that matches under this rule.
    """

    evidence: str
    prior: float
    equal: tuple[str, ...]
    varying: str = "id"
    similar: str | None = None

    @property
    def is_by_name_alone(self) -> bool:
        return set(self.equal) <= {"first", "last"}

    @property
    def is_by_contact(self) -> bool:
        return not set(self.equal).isdisjoint(_CONTACT_FIELDS)


def _build_rules_for_field(field: str, label: str) -> tuple[MatchRule, ...]:
    return (
        MatchRule(f"same name and {label}", 1e-2, ("first", "last", field)),
        MatchRule(
            f"same {label}, similar last name", 5e-3, ("first", field), "last", "last"
        ),
        MatchRule(
            f"same {label}, similar first name", 2e-3, ("last", field), "first", "first"
        ),
        MatchRule(
            f"same first name and {label}", 5e-5, ("first", field), varying="last"
        ),
    )


MATCH_RULES = (
    *_build_rules_for_field("street_in_zip", "address"),
    *_build_rules_for_field("street_in_city", "address"),
    *_build_rules_for_field("email", "email"),
    *_build_rules_for_field("phone", "phone"),
    # Require a different street: the same street address in another town is not a plausible move.
    MatchRule("same name", 5e-3, ("first", "last"), varying="street"),
    MatchRule("same first name, similar last name", 2e-3, ("first",), "last", "last"),
    MatchRule("same last name, similar first name", 1e-3, ("last",), "first", "first"),
)


def match_customers(customer_docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Link customer ids to lower ids that probably belong to the same person.

    Each link has its strongest ``evidence`` and ``probability``, plus the ``person_id`` of its
    connected component.
    """
    records = _normalize_records(customer_docs)
    num_customers = max(records.select("id").distinct().count(), 1)
    signatures = _find_shared_signatures(records)
    groups = _with_match_probability(
        materialize(_build_candidate_groups(signatures, num_customers)), num_customers
    )
    matched_groups = groups.filter(F.col("probability") >= threshold)
    links = materialize(
        salted_join(
            signatures,
            matched_groups.select("signature", "hub", "probability"),
            ["signature"],
        )
        .filter(F.col("id") != F.col("hub"))
        .groupBy("id", "hub")
        .agg(F.max(F.struct("probability", "rule")).alias("best"))
    )
    edges = links.select("id", "hub").toDF("src", "dst")
    components = connected_components(links.select("id").distinct(), edges)
    return links.join(components, "id").select(
        F.col("id").alias("customer_id"),
        F.col("hub").alias("matched_customer_id"),
        F.get(F.lit([rule.evidence for rule in MATCH_RULES]), "best.rule").alias(
            "evidence"
        ),
        "best.probability",
        F.col("component").alias("person_id"),
    )


def _normalize_records(customer_docs: DataFrame) -> DataFrame:
    """Normalize and deduplicate records, adding the distinct customer count for each value."""
    street = normalize_text("address.street")
    city = normalize_text("address.city")
    # Strip leading zeros (spreadsheets drop them) and the ZIP+4 suffix (only some records have it).
    zip_code = normalize_text(F.regexp_replace("address.zip", r"^\s*0+|-\d{4}\s*$", ""))
    locality = F.coalesce(zip_code, city, F.lit(""))
    normalized = customer_docs.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("id"),
        F.xxhash64(street, locality == "").alias("street"),
        normalize_text("first_name").alias("first"),
        normalize_text("last_name").alias("last"),
        F.concat(street, F.lit(" "), locality).alias("street_in_zip"),
        F.concat(street, F.lit(" "), city).alias("street_in_city"),
        email_key().alias("email"),
        phone_key().alias("phone"),
    )
    hashed_records = normalized.distinct().withColumn(
        "record", F.xxhash64(F.to_json(F.struct(*_MATCH_FIELDS)))
    )
    keys = ["id", "street", "record"]
    values = hashed_records.unpivot(keys, list(_MATCH_FIELDS), "field", "value")
    values = materialize(values.dropna(subset="value"))
    value_counts = values.groupBy("field", "value").agg(
        F.count_distinct("id").alias("holders")
    )
    pivot_exprs = (
        F.max(F.when(F.col("field") == name, F.col(source))).alias(name + suffix)
        for name in _MATCH_FIELDS
        for source, suffix in (("value", ""), ("holders", "_holders"))
    )
    values_with_counts = salted_join(values, value_counts, ["field", "value"])
    return materialize(values_with_counts.groupBy(*keys).agg(*pivot_exprs))


def _find_shared_signatures(records: DataFrame) -> DataFrame:
    """Return one row per id and shared signature. Most signatures are filtered out here."""
    signatures = reduce(
        DataFrame.union, (_build_signatures(records, rule) for rule in MATCH_RULES)
    )
    signatures = materialize(signatures)
    has_variation = (F.min("variety") < F.max("variety")).alias("varies")
    shared_signatures = materialize(
        signatures.groupBy("signature").agg(has_variation).filter("varies")
    )
    per_id = (
        KeySet(shared_signatures, "signature")
        .keep(signatures)
        .groupBy("signature", "rule", "id")
    )
    return materialize(
        per_id.agg(*(F.max(name).alias(name) for name in ("peers", *_CONTACT_FIELDS)))
    )


def _build_signatures(records: DataFrame, rule: MatchRule) -> DataFrame:
    """Generate each record's signatures for a rule.

    ``peers`` is the product, over the rule's fields, of the number of other customers with the same
    value. Each count excludes the candidate pair and adds 0.5 as smoothing for unseen customers.
    """
    peers = F.col(f"{rule.similar}_holders") - 0.5 if rule.similar else F.lit(1.0)
    for name in rule.equal:
        peers *= F.greatest(F.col(f"{name}_holders") - 1.5, F.lit(0))
    variant_hashes = (
        deletion_variant_hashes(F.col(rule.similar))
        if rule.similar
        else F.array(F.lit(0))
    )
    rule_index = F.lit(MATCH_RULES.index(rule))
    return (
        records.filter(peers > 0)
        .withColumn("spelling", F.explode(variant_hashes))
        .select(
            F.xxhash64(rule_index, *rule.equal, "spelling").alias("signature"),
            rule_index.alias("rule"),
            "id",
            F.xxhash64(rule.varying).alias("variety"),
            peers.alias("peers"),
            *(
                F.struct(name, f"{name}_holders").alias(name)
                for name in _CONTACT_FIELDS
            ),
        )
    )


def _build_candidate_groups(signatures: DataFrame, num_customers: int) -> DataFrame:
    """Return signatures shared by multiple ids, with their expected chance matches (``strangers``).

    ``confirmed`` is 1 if the ids share a contact that is unique to the group, and decreases as more
    customers outside the group have that contact.
    """
    size = F.count("*")
    contact_scores = (
        F.when(
            F.min(name) == F.max(name),
            safe_divide(size - 1, F.max(name)[f"{name}_holders"] - 1),
        )
        for name in _CONTACT_FIELDS
    )
    groups = signatures.groupBy("signature", "rule").agg(
        size.alias("size"),
        F.min("id").alias("hub"),
        F.min("peers").alias("peers"),
        F.greatest(*contact_scores, F.lit(0.0)).alias("confirmed"),
    )
    num_fields = _lookup_by_rule(
        [len(rule.equal) + bool(rule.similar) for rule in MATCH_RULES]
    )
    # Few people have more than three accounts, so a larger name-only group indicates a common name.
    common_name_penalty = F.when(
        _lookup_by_rule([rule.is_by_name_alone for rule in MATCH_RULES]),
        F.col("size") - 2,
    )
    chance_matches = (
        F.col("peers")
        / F.pow(F.lit(num_customers), num_fields - 1)
        * F.greatest(common_name_penalty, F.lit(1))
    )
    return groups.filter(F.col("size") > 1).withColumn("strangers", chance_matches)


def _with_match_probability(groups: DataFrame, num_customers: int) -> DataFrame:
    """Add the probability that two ids in a group are the same person, given only its signature."""
    # Safe to collect: one bin per rule and 0.1 step in log space gives a few thousand rows at most.
    histogram = groups.groupBy("rule", F.exp(F.round(F.log("strangers"), 1))).agg(
        F.sum("size"), F.sum(F.col("size") * F.col("confirmed"))
    )
    weights = _fit_rule_weights(
        *(column.to_numpy() for column in histogram.toArrow().columns), num_customers
    )
    rule_weight = _lookup_by_rule(weights.tolist())
    return groups.withColumn(
        "probability", rule_weight / (rule_weight + F.col("strangers"))
    )


def _fit_rule_weights(
    rules: np.ndarray,
    chance_matches: np.ndarray,
    id_counts: np.ndarray,
    confirmed_counts: np.ndarray,
    num_customers: int,
) -> np.ndarray:
    """Fit one weight per rule using EM.

    The weight is the expected number of chance matches at which a match without a confirming
    contact has probability 0.5.
    """
    priors = np.array([rule.prior for rule in MATCH_RULES])
    # A shared contact is not independent evidence if the rule already matches on it.
    can_confirm = np.array([not rule.is_by_contact for rule in MATCH_RULES])
    confirmed_counts = confirmed_counts * can_confirm[rules]

    def estimate_duplicates(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            rules,
            counts * weights[rules] / (weights[rules] + chance_matches),
            len(MATCH_RULES),
        )

    rates = priors
    contact_share = PRIOR_CONTACT_SHARE
    corrections = np.zeros(len(MATCH_RULES))
    for _ in range(_FIT_ITERATIONS):
        weights = rates * np.exp(corrections)
        unconfirmed_weights = weights * (1 - contact_share * can_confirm)
        duplicates = estimate_duplicates(
            id_counts - confirmed_counts, unconfirmed_weights
        )
        duplicates = duplicates + np.bincount(rules, confirmed_counts, len(MATCH_RULES))
        # Fields are not fully independent, so use contacts to correct the chance-match estimate.
        predicted = estimate_duplicates(id_counts, weights)
        corrections += (duplicates - predicted - corrections) / (
            duplicates + predicted + 1
        )
        # Leave one pair out so that a single match cannot inflate its own probability.
        observed = np.maximum(duplicates - 2, 0)
        rates = (observed + PRIOR_CUSTOMERS * priors) / (
            num_customers + PRIOR_CUSTOMERS
        )
        shared_contact_count = (
            confirmed_counts.sum() + PRIOR_DUPLICATES * PRIOR_CONTACT_SHARE
        )
        contact_share = shared_contact_count / (
            duplicates[can_confirm].sum() + PRIOR_DUPLICATES
        )
    return unconfirmed_weights


def _lookup_by_rule(values: list) -> Column:
    return F.get(F.lit(values), "rule")
