"""Generate a small marketplace dataset with a high rate of edge cases.

All data, including the malformed text, is synthetic. Values are sampled from short lists
so that ties, duplicate keys and boundary values occur frequently.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from order_insights.functions.delivery import ORDER_TIMES
from order_insights.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_STATUSES,
    ORDERS,
    REVIEWS,
    SELLERS,
)

NAN = float("nan")

# Covers gaps of exactly or nearly one week, daylight saving transitions and multiple years.
TIMESTAMPS = [
    "2023-03-05 10:00:00",
    "2024-03-03 02:30:00",
    "2024-03-10 00:00:00",
    "2024-03-10 02:30:00",
    "2024-03-10 02:30:01",
    "2024-03-17 00:00:00",
    "2024-03-17 02:30:00",
    "2024-03-31 00:00:00",
    "2024-06-30 23:59:59",
    "2024-07-01 00:00:00",
    "2024-11-03 01:30:00",
    "2025-01-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:15:00",
    "2024-03-10",
    "2024-03-10T02:30:00",
    "2024-3-10 2:30:00",
]
INVALID_TIMESTAMPS += ["2024-03-10 02:30:00\n", "2024-03-10 02:30:00.5", "a confirmar"]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "n/a ",
    "São José",
    "Sa\u0303o Jose\u0301",
    "SÃO JOSÉ",
    " bom bom ",
    "😀 10",
]
TEXTS += [
    'diz "ótimo", sim',
    "a\\",
    "linha\n\nlinha",
    "linha\r\nlinha",
    "só\rcr",
    "～",
    "\t#",
]
STATES = ["VK"] * 14 + ["QL"] * 3 + ["vk", "VK ", "ÇÃ", "😀😀", "", None]
ZIP_PREFIXES = [1000] * 4 + [2000, 3000, 99999, 999, 100000, -5, None]
AMOUNTS = [10.0, 10.0, 20.0, 0.1, 99.9, 12345678.5, 0.0, -4.25, NAN, None]
CATEGORIES = ["cestos", "cestos", "potes", "Cestos", "bancos", "", None]
NUMERIC_STRINGS = [
    "1.0",
    "01037",
    " 2 ",
    "+3",
    ".5",
    "1.",
    "1.2e2",
    "1e999",
    "12,50",
    "-1",
    "0",
    "inf",
    "NA",
]
NUMERIC_STRINGS += [
    "9223372036854775807",
    "9223372036854775808",
    "1d",
    "0x10",
    "٣",
    "\t1",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> str | None:
        return choice(INVALID_TIMESTAMPS if rng.random() < 0.1 else TIMESTAMPS)

    def make_key(prefix: str, cardinality: int) -> str | None:
        """Sample a skewed key: about a third are one hot key, and a few are null or unknown."""
        return choice(
            [f"{prefix}0"] * 7
            + [f"{prefix}{rng.randrange(cardinality)}"] * 12
            + [None, "unknown"]
        )

    def make_order(order_id: str | None) -> dict:
        status = choice(
            ["delivered"] * 22 + [*ORDER_STATUSES, "Delivered", "delivered ", "", None]
        )
        timestamps = {name: make_timestamp() for name in ORDER_TIMES}
        if status != "delivered" and rng.random() < 0.7:
            timestamps["order_delivered_customer_date"] = choice(INVALID_TIMESTAMPS)
        return {
            "order_id": order_id,
            "customer_id": make_key("c", 150),
            "order_status": status,
            **timestamps,
        }

    def make_address(prefix: str) -> dict:
        fields = {
            "zip_code_prefix": choice(ZIP_PREFIXES),
            "city": choice(TEXTS),
            "state": choice(STATES),
        }
        return {f"{prefix}_{name}": value for name, value in fields.items()}

    def make_item() -> dict:
        return {
            "order_id": make_key("o", 400),
            "order_item_id": choice([1, 1, 1, 2, 3, 0, None]),
            "product_id": make_key("p", 30),
            "seller_id": make_key("s", 12),
            "shipping_limit_date": make_timestamp(),
            "price": choice(AMOUNTS),
            "freight_value": choice(AMOUNTS),
        }

    def make_review() -> dict:
        return {
            "review_id": make_key("r", 400),
            "order_id": make_key("o", 400),
            "review_score": choice([1, 2, 3, 4, 5, 5, 0, 6, None]),
            "review_comment_title": choice(TEXTS),
            "review_comment_message": choice([*TEXTS, "muito longo, " * 1500 + "fim"]),
            "review_creation_date": make_timestamp(),
            "review_answer_timestamp": make_timestamp(),
        }

    def make_payment() -> dict:
        return {
            "order_id": make_key("o", 400),
            "payment_sequential": choice([1, 1, 2, 0, None]),
            "payment_type": choice(["boleto", "voucher", "Boleto", "", None]),
            "payment_installments": choice([0, 1, 24, 25, -1, None]),
            "payment_value": choice(AMOUNTS),
        }

    def make_product() -> dict:
        return {
            "product_id": make_key("p", 30),
            "product_category_name": choice(CATEGORIES),
            "product_name_lenght": choice(AMOUNTS),
            "product_photos_qty": choice([1.0, None]),
            **{
                f"product_{name}": choice(AMOUNTS)
                for name in ("weight_g", "length_cm", "height_cm")
            },
            "product_width_cm": rng.uniform(1, 50),
        }

    def make_geolocation() -> dict:
        return {
            "geolocation_lat": choice(
                [-20.0, rng.uniform(-30, 0), -34.0, 6.0, 42.0, NAN, None]
            ),
            "geolocation_lng": choice(
                [-45.0, rng.uniform(-70, -35), -74.0, -32.0, -8.0, NAN, None]
            ),
            **make_address("geolocation"),
        }

    def make_customer(index: int) -> dict:
        return {
            "customer_id": f"c{index}",
            "customer_unique_id": make_key("u", 90),
            **make_address("customer"),
        }

    def make_translation() -> dict:
        english_name = choice(["baskets", "pots", None])
        return {
            "product_category_name": choice(CATEGORIES[:3] + [None]),
            "product_category_name_english": english_name,
        }

    def make_raw_export(rows: list[dict], n_duplicates: int = 0) -> list[dict]:
        rows = rows + rng.sample(rows, n_duplicates)
        row_numbers = rng.sample(range(3 * len(rows)), len(rows))
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]

    def make_update(update_id: int) -> dict:
        changed_at = datetime(2025, 1, 1) + timedelta(
            days=choice([-9, 0, 0, 5]), microseconds=choice([0, -1])
        )
        received_at = changed_at + timedelta(days=choice([0, 0, 40]))
        return {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": received_at,
            **make_order(make_key("o", 500)),
        }

    row_factories = {
        ORDERS: lambda: make_order(make_key("x", 9)),
        ITEMS: make_item,
        CUSTOMERS: lambda: make_customer(1),
        REVIEWS: make_review,
        SELLERS: lambda: {"seller_id": "s1", **make_address("seller")},
    }
    updates = [make_update(update_id) for update_id in rng.sample(range(5000), 600)]
    drops = [
        (schema.name, _generate_csv(rng, schema.columns, make_row))
        for schema, make_row in row_factories.items()
        for _ in range(40)
    ]
    drops += [
        ("raw_orders", text)
        for text in ("", "\n\r\n", "\ufeff", " ", '""', "\r", "a\r")
    ]
    drops += [("Raw_Orders", "a,b\n1,2")]
    drops += [
        (ITEMS.name, ",".join(ITEMS.columns) + f'\no,"{text}",p,s,t,"{text}",0')
        for text in NUMERIC_STRINGS
    ]
    return {
        "raw_orders": make_raw_export([make_order(f"o{i}") for i in range(400)]),
        "raw_customers": make_raw_export([make_customer(i) for i in range(150)]),
        "raw_order_items": make_raw_export([make_item() for _ in range(900)], 40),
        "raw_payments": make_raw_export([make_payment() for _ in range(600)], 20),
        "raw_reviews": make_raw_export([make_review() for _ in range(500)], 20),
        "raw_products": make_raw_export([make_product() for _ in range(70)], 5),
        "raw_sellers": make_raw_export(
            [
                {"seller_id": make_key("s", 12), **make_address("seller")}
                for _ in range(30)
            ],
            3,
        ),
        "raw_geolocation": make_raw_export(
            [make_geolocation() for _ in range(300)], 60
        ),
        "raw_category_translation": make_raw_export(
            [make_translation() for _ in range(8)]
        ),
        "order_updates": rng.sample(updates + updates[:60], 660),
        "csv_drops": [
            {"drop_id": drop_id, "target_table": target_table, "csv_text": text}
            for drop_id, (target_table, text) in enumerate(drops)
        ],
    }


def _generate_csv(rng: random.Random, columns: list[str], make_row) -> str:
    """Generate CSV text with randomly injected header, record and quoting errors."""

    def should_inject() -> bool:
        return rng.random() < 0.12

    def format_field(value: object) -> str:
        if isinstance(value, (int, float)) and should_inject():
            value = rng.choice(NUMERIC_STRINGS)
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in '",\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or should_inject()
            else text
        )

    header = rng.sample(columns, len(columns) - should_inject())
    if should_inject():
        header.append(rng.choice([header[0], header[0].upper(), "canal", ""]))
    lines = [",".join(map(format_field, header))]
    for _ in range(rng.randrange(4)):
        fields = [format_field(make_row().get(name)) for name in header]
        fault_type = rng.randrange(20)
        lines.append(
            ",".join(
                fields[:-2] if fault_type == 0 else fields + ["x"] * (fault_type == 1)
            )
        )
        lines += [""] * should_inject()
    text = rng.choice(["\n", "\r\n"]).join(lines + [""] * rng.randrange(2))
    if should_inject():
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(['"', '""']) + text[pos:]
    return "\ufeff" * should_inject() + "\n" * should_inject() + text
