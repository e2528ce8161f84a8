"""Generate a small shop dataset with many edge-case values, duplicates and skewed keys.

All data is synthetic, including the deliberately corrupted export lines.
"""

import json
import math
from random import Random

from tests.building import make_change, customer, export, order, stored

DATES = [
    *(
        f"{year}-{month}-{day}"
        for year in (2023, 2024)
        for month in (1, 2, 12)
        for day in (1, 28)
    ),
    *("2024", "2024-2", " 2024-02-29 ", "\t2023-12-31\n", "2024-07-01T23:00:00-07:00"),
    *(
        "2024-10-05 late",
        "2023-02-29",
        "2024-13-01",
        "0000-00-00",
        "2024/01/05",
        "2024-01 x",
    ),
    *("62704", "", "n/a", None),
]
AMOUNTS = [
    *(
        10.0,
        19.99,
        5.5,
        120.25,
        7.1,
        33.0,
        0.1 + 0.2,
        1.005,
        2.675,
        -0.005,
        0.004999,
        -12.0,
    ),
    *(0.0, -0.0, 1e-9, 987654321012.34, 1e16, math.inf, -math.inf, math.nan, None),
]
QUANTITIES = [1, 1, 1, 2, 3, 0, -2, 2**31 - 1, None]
STATUSES = [
    *(
        "Shipped",
        "Shipped",
        "Completed",
        "Pending",
        "Pending",
        "Processing",
        "Cancelled",
    ),
    *("shipped", "Shipped ", "", None),
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
PRODUCTS = [
    "P1",
    "P1",
    "P1",
    "P2",
    "P2",
    "P3",
    "P10",
    "p1",
    "",
    None,
    "Ｐ",
    "\U0001f6d2",
]
CUSTOMERS = [
    *["C1"] * 9,
    *(f"C{number}" for number in range(2, 16)),
    "c1",
    " C1",
    "",
    None,
]
NAMES = ["Ana", "Bo", " Bo ", "Zoë", "Zoë", 'Di "D", \\', "two\r\nlines", "", None]
EMAILS = [
    *(" A@x.test", "a@X.test", "Ä@x.test", "ä@x.test", "a@b@c", "@x", "x@", "a b@c"),
    *("b@x.test\n", "none", "", None),
]
PHONES = ["555-010-0001", "(555) 0100001", "000-000-0000", "123456", "١" * 8, "", None]
STATES = ["MA", "MA", "TX", "WA", "ma", "MA ", "", None]
ZIPS = ["02134", "02134-0001", "2134", "02134\n", "02134-1", None]
# Hour 1610 of the feed falls in a DST gap in the test time zone.
HOURS = [0, 1, 1, 2.5, 30, 168, 169, 200, 400, 1442.5, 1609, 1610.25, 1611, 2000]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    random = Random(seed)
    orders = _with_duplicates(random, [_order(random) for _ in range(260)])
    # Add one order with many documents whose items differ, then duplicates under new order IDs.
    orders += [order("O-big", items=_random_items(random)) for _ in range(60)]
    orders += [
        doc
        | {"order_id": f"again-{index}", "items": doc["items"] and doc["items"][::-1]}
        for index, doc in enumerate(orders[:20] + orders[:1] * 20)
    ]
    customers = _with_duplicates(random, [_random_customer(random) for _ in range(24)])
    customers += [
        _make_linked_customer(index) for index in random.sample(range(40), 40)
    ]
    first_deleted_index = len(customers)
    customers += [
        customer("C-gone", email="gone@x.test"),
        customer("C-gone", last_name="Other"),
    ]
    orders += [order("O-gone", "C-gone", [("P1", 1, 1.0), ("P2", 1, 9.0)])]
    deletions = [
        make_change(9000 + n, "delete", first_deleted_index + n, 2001) for n in range(2)
    ]
    return {
        "order_docs": stored(*orders),
        "customer_docs": stored(*customers),
        "order_changes": _generate_change_feed(random, _order, orders, 400),
        "customer_changes": _generate_change_feed(
            random, _random_customer, customers[:30], 90
        )
        + deletions,
        "order_export": export(
            _generate_export_lines(random, stored(*orders, *orders[:9]))
        ),
        "customer_export": export(
            _generate_export_lines(random, stored(*customers) * 3)
        ),
        "state_regions": [
            {"state": "MA", "region": "East"},
            {"state": "TX", "region": "South"},
        ],
    }


def _random_items(random: Random) -> list | None:
    size = random.choice([None, 0, 1, 1, 2, 3, 4, 9])
    value_pools = (PRODUCTS, QUANTITIES, AMOUNTS)
    items = [tuple(map(random.choice, value_pools)) for _ in range(size or 0)]
    return None if size is None else items + random.choice([[], [], items[:1], [None]])


def _order(random: Random) -> dict:
    order_id = random.choice([*(f"O{n}" for n in range(300)), *["O0", "", None] * 15])
    other_fields = map(random.choice, (DATES, DATES, STATUSES, AMOUNTS))
    return order(
        order_id, random.choice(CUSTOMERS), _random_items(random), *other_fields
    )


def _random_customer(random: Random) -> dict:
    address = tuple(map(random.choice, (NAMES, NAMES, STATES, ZIPS)))
    address = random.choice([address] * 6 + [None, (None,) * 4])
    contact_fields = map(random.choice, (CUSTOMERS, NAMES, NAMES, EMAILS, PHONES))
    return customer(
        *contact_fields, address, random.choice([*DATES, "2025-01-01", "2025-01-02"])
    )


def _make_linked_customer(index: int) -> dict:
    """Build a customer that shares an email with one neighbour and a phone with the other.

    Consecutive indexes therefore form a single connected component.
    """
    email = f"link{index // 2}@x.test"
    phone = f"555-020-{(index + 1) // 2:04}"
    return customer(f"L{index:02}", email=email, phone=phone)


def _with_duplicates(random: Random, documents: list[dict]) -> list[dict]:
    return documents + random.choices(documents, k=len(documents) // 5)


def _generate_change_feed(
    random: Random, document_factory, existing: list[dict], size: int
) -> list[dict]:
    operations = ["insert"] * 4 + ["update"] * 3 + ["replace", "upsert", "delete"]
    changes = []
    for change_id in random.sample(range(5000), size):
        doc_index = random.choice(
            [0, random.randrange(len(existing)), 10_000 + random.randrange(70)]
        )
        document = random.choice(
            [document_factory(random)] * 5 + [random.choice(existing), None]
        )
        hour = random.choice(HOURS)
        delay = random.choice([0, 0, 0.001, 24, 24.0001, 900])
        changes.append(
            make_change(
                change_id, random.choice(operations), doc_index, hour, document, delay
            )
        )
    return _with_duplicates(random, changes)


def _generate_export_lines(random: Random, documents: list[dict]) -> list[str]:
    lines = [
        "",
        "  ",
        "null",
        "[]",
        '[{"_id": {"oid": "a"}}]',
        "7",
        "export ended",
        "{}",
    ]
    lines += ['{"$date": "2024"}']
    for document in documents:
        exported = _wrap_extended_json(
            random, dict(random.sample(list(document.items()), len(document)))
        )
        exported["_id"] = {random.choice(["$oid", "oid"]): document["_id"]["oid"]}
        if random.random() < 0.4:
            _corrupt_document(random, exported)
        line = json.dumps(exported, ensure_ascii=random.random() < 0.5)
        malformed = [
            line[:-5],
            f"{line} x",
            f"{line},{line}",
            f"{line}]",
            line.replace('"', "'"),
        ]
        lines.append(random.choice([line, f" \t{line} "] * 15 + malformed))
    return lines + lines[-20:]


def _wrap_extended_json(random: Random, value, key: str = ""):
    if isinstance(value, dict):
        return {
            name: _wrap_extended_json(random, member, name)
            for name, member in value.items()
        }
    if isinstance(value, list):
        return [_wrap_extended_json(random, element) for element in value]
    if isinstance(value, float) and (not math.isfinite(value) or random.random() < 0.3):
        return {random.choice(["$numberDouble", "$numberDecimal"]): json.dumps(value)}
    if isinstance(value, int) and random.random() < 0.3:
        return {random.choice(["$numberInt", "$numberLong"]): str(value)}
    if isinstance(value, str) and key.endswith("_date") and random.random() < 0.3:
        return {"$date": value}
    return value


def _corrupt_document(random: Random, document: dict) -> None:
    """Replace one field, at any depth, with a value of a random type, and add unknown fields."""
    corrupt_values = [
        *(
            None,
            5,
            2.5,
            3_000_000_000,
            "5",
            True,
            [],
            ["x"],
            [[]],
            {},
            {"$date": "2024-01-02"},
        ),
        *(
            {"$date": 5},
            {"$date": "2024", "tz": 0},
            {"$numberInt": "4"},
            {"$numberInt": "four"},
        ),
    ]
    parent = document
    key = random.choice(list(parent))
    while (
        parent[key] and isinstance(parent[key], (dict, list)) and random.random() < 0.7
    ):
        parent = parent[key]
        key = random.choice(
            list(parent) if isinstance(parent, dict) else range(len(parent))
        )
    parent[key] = random.choice(corrupt_values)
    document.update(
        {"a.b": 1, "a": {"b": random.choice(corrupt_values)}, "": [[{"deep": [None]}]]}
    )
    document.update({"Status": 1, "c": {"d": 1, "D": 2}})
