"""Small input tables sampled from a few boundary values, so that edge cases occur in combination.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from salesmart.sources import tables
from tests.support import write_table

NAN, INFINITY = float("nan"), float("inf")

# The last two regions sort differently by code point than by UTF-16 code unit.
REGIONS = ["North America", "EMEA", "APAC", "LATAM", "Îles d'Avrel"]
REGIONS += ["Unknown", "emea", "", "apac\t", "ｚ", "𝒜"]
CHANNELS = ["Direct", "Online", "Retail", "online", "", None]
CATEGORIES = ["General", "Office", "Café & Pantry", "Unknown", "", None]
REPS = ["REP-1", "REP-2", "REP-2 ", 'says "hi"\nthere', None]
CUSTOMERS = ["", "  ", "\t", "cust-1", "é", "é", *(f"CUST-{n}" for n in range(70))]
SKUS = ["", "SKU-ｚ", "SKU-𝒜", *(f"SKU-{n}" for n in range(45))]
REVENUES = [0.01, 10.0, 10.0, 20.0, 25.5, 100.0, 999_999.99]
BAD_REVENUES = [None, NAN, 0.0, -0.0, -150.0, 1_000_000.0, INFINITY, -INFINITY]
UNITS = [1, 1, 2, 5, 100, 101, 0, -3, None]
# Orphaned facts reference the next surrogate key that a dimension would assign.
MAX_KEY = 2**33
ORPHAN_KEY = MAX_KEY + 1

# Covers a leap day, two timestamps in New York's DST gap, and a batch with no valid rows.
BATCH_TIMES = [
    datetime(2024, 2, 29, 6),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 500),
    datetime(2025, 7, 1),
]
INVALID_BATCH_TIME = datetime(2025, 1, 1, 12)
SALE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2019, 2, 27, 23, 59, 59),
    datetime(2019, 2, 28),
    datetime(2024, 1, 30, 6),
    datetime(2024, 2, 29),
    datetime(2024, 2, 29, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 15),
    datetime(2025, 6, 30, 23, 59, 59),
    datetime(2101, 1, 1),
    None,
]


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    rows_by_table = {
        tables.RAW_TRANSACTIONS: _generate_raw_transactions(rng),
        tables.TRANSACTION_RECORDS: _generate_records(rng),
        tables.PRICE_PAYLOADS: _generate_price_payloads(rng),
        tables.INDICATOR_PAYLOADS: _generate_indicator_payloads(rng),
        tables.DAILY_PRICES: _generate_prices(rng),
        **_generate_logs(rng),
        **_generate_star(rng),
    }
    for table, rows in rows_by_table.items():
        write_table(output_dir, table, rng.sample(rows, len(rows)))


def _choose_skewed(rng, values):
    """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _choose_weighted(rng, common_values, rare_values, common_probability=0.9):
    return rng.choice(
        common_values if rng.random() < common_probability else rare_values
    )


def _generate_raw_transactions(rng):
    ids = ["PENDING", "", None, "T1", *(f"t{n}" for n in range(0, 1600, 12))]
    rows = [
        (
            _choose_skewed(rng, ids),
            _choose_skewed(rng, SALE_TIMES[4:] + SALE_TIMES[:4]),
            _choose_skewed(rng, ["CUST-1", None, *CUSTOMERS]),
            _choose_skewed(rng, [None, *SKUS]),
            rng.choice([None, *REGIONS]),
            _choose_weighted(rng, [*REVENUES, 0.0004], BAD_REVENUES, 0.8),
            rng.choice(UNITS),
            rng.choice(CHANNELS),
            rng.choice(REPS),
            rng.choice(BATCH_TIMES),
        )
        for _ in range(700)
    ]
    redeliveries = [(*row[:-1], rng.choice(BATCH_TIMES)) for row in rows[:80]]
    quantity_corrections = [
        (*row[:6], rng.choice(UNITS), *row[7:]) for row in rows[80:160]
    ]
    return [
        *rows,
        *rows[-40:],
        *redeliveries,
        *quantity_corrections,
        (*[None] * 9, INVALID_BATCH_TIME),
    ]


def _generate_records(rng):
    bad_dates = [
        "2023-02-29",
        "2024",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "2024-01-01\n",
    ]
    bad_amounts = ["", "1,5", " 1", "1d", []]
    choices_by_field = {
        "transaction_id": (["a", "", "ü\n", 17], [None, 1.5, True, {"id": "a"}]),
        "date": (
            ["2024-02-29", "2024-03-10 02:30:00", "2024-01-01T00:00:00.123456"],
            [None, 20240101, *bad_dates],
        ),
        "customer_id": (["CUST-1", " ", "true", "null", "{}"], [None, ["CUST-1"]]),
        "revenue_usd": (
            [10.5, "10.50", 7, -1, 12345678.9],
            [None, "NaN", *bad_amounts],
        ),
        "units_sold": (
            [1, "-2", 2**31 - 1],
            [None, 2**31, 1.0, "1.5", "+1", "a dozen", False],
        ),
        "rep_id": (["REP-1", -12], [None]),
        "Region": (["EMEA"], [None]),
        "extra": ([{"channel": "Kiosk"}], [None]),
    }
    bodies = [
        json.dumps(
            {
                name: _choose_weighted(rng, *choices)
                for name, choices in choices_by_field.items()
                if rng.random() < 0.9
            },
            indent=rng.choice([None, 1]),
        )
        for _ in range(400)
    ]
    bodies += [
        None,
        "",
        "{}",
        "null",
        "17",
        '"text"',
        "[]",
        "[{}]",
        "{'rep_id': 'a'}",
        "{} {}",
    ]
    bodies += [
        "{},{}",
        "{}]",
        bodies[0][:-5],
        bodies[0] + " trailing",
        f" {bodies[0]}\n",
    ]
    start = datetime(2024, 3, 10, 1)
    return [
        (n, start + timedelta(minutes=rng.randrange(180)), body)
        for n, body in enumerate(bodies)
    ]


def _generate_price_payloads(rng):
    def generate_price_bar():
        price_fields = ["1. open", "2. high", "3. low", "4. close"]
        valid_prices = ["8.25", 9, 0.5]
        invalid_prices = [None, "n/a", "NaN"]
        fields = {
            name: _choose_weighted(rng, valid_prices, invalid_prices, 0.99)
            for name in price_fields
        }
        fields["5. volume"] = _choose_weighted(
            rng, ["930", 2**40], [9.0, "1.5", 2**63, {}], 0.97
        )
        return _choose_weighted(
            rng, [fields, fields | {"6. note": "halted"}], [None, {}, "", 5, []], 0.97
        )

    def generate_series():
        valid_dates = [f"2025-06-{n:02}" for n in range(1, 9)]
        invalid_dates = ["2025-02-30", "2025-6-1", "today"]
        return {
            _choose_weighted(
                rng, valid_dates, invalid_dates, 0.98
            ): generate_price_bar()
            for _ in range(rng.randint(1, 4))
        }

    metadata = {"About": {"symbol": "X"}}
    bodies = [
        json.dumps(metadata | {"Time Series (Daily)": generate_series()})
        for _ in range(150)
    ]
    invalid_bodies = [
        json.dumps({"Time Series (Daily)": value})
        for value in ({}, [], None, "", "soon", 3)
    ]
    invalid_bodies += [None, "<html>", '{"Note": "quota"}']
    invalid_bodies += [bodies[0][:-1], bodies[0] + "}", f"[{bodies[0]}]"]
    symbols = ["HOT", "A/B", "a/b", "O'X", "", "A B", *(f"S{n}" for n in range(30))]
    rows = [(_choose_skewed(rng, symbols), body) for body in bodies] + [
        ("STALE", body) for body in invalid_bodies
    ]
    return [(n, rng.choice(BATCH_TIMES), *row) for n, row in enumerate(rows)]


def _generate_indicator_payloads(rng):
    def generate_observation():
        observation = {
            "countryiso3code": rng.choice(["XAB", "XCD", "", None]),
            "date": rng.choice(["2024", "2025", 2023]),
            "value": rng.choice([1.5, "-2.25", 3, None]),
        }
        edge_cases = [
            {"value": None, "date": "later"},
            observation | {"value": "withheld"},
            observation | {"value": 1, "date": "2024Q1"},
            {"date": "2024", "value": 1},
            {"countryiso3code": "XAB", "date": "2024"},
            *(None, "", "text", 4, [observation]),
        ]
        return _choose_weighted(rng, [observation], edge_cases)

    pages = [
        [generate_observation() for _ in range(rng.randint(0, 5))] for _ in range(200)
    ]
    bodies = [json.dumps([{"page": 1}, observations]) for observations in pages]
    single_observation = {"countryiso3code": "XAB", "date": "2024", "value": 9}
    invalid_bodies = [
        json.dumps([{}, data])
        for data in (None, single_observation, json.dumps([single_observation]), 5)
    ]
    invalid_bodies += [None, "[]", "[{}]", "{}", bodies[0][:-1], bodies[0] + "]"]
    rows = [(rng.choice(BATCH_TIMES[:-1]), body) for body in bodies]
    return [
        (n, *row)
        for n, row in enumerate(
            rows + [(BATCH_TIMES[-1], body) for body in invalid_bodies]
        )
    ]


def _generate_prices(rng):
    def generate_series(symbol, close_prices, interval_hours, count):
        offsets = rng.sample(range(2 * count), count)
        timestamps = (
            datetime(2025, 6, 30) - timedelta(hours=interval_hours * offset)
            for offset in offsets
        )
        invalid_prices = [None, NAN, 0.0, -1.0, INFINITY]
        return [
            (
                symbol,
                ts,
                NAN,
                None,
                1.0,
                _choose_weighted(rng, close_prices, invalid_prices),
                2**40,
            )
            for ts in timestamps
        ]

    random_prices = [rng.uniform(1, 50) for _ in range(100)]
    return [
        *generate_series("HOT", random_prices, interval_hours=5, count=300),
        *generate_series("STALE", random_prices, interval_hours=24, count=40),
        *generate_series("FLAT", [0.1], interval_hours=24, count=40),
        *generate_series("a/b", random_prices, interval_hours=24, count=3),
        *(
            row
            for n in range(5)
            for row in generate_series(
                f"S{n}", [8.25, 9.0], interval_hours=24, count=20
            )
        ),
    ]


def _generate_logs(rng):
    def generate_timestamp(lookback_days):
        return datetime(2025, 7, 1) - timedelta(
            hours=6 * rng.randrange(4 * lookback_days)
        )

    statuses = ["Success", "Success", "success", "Failed: made-up error"]
    runs = [
        (
            generate_timestamp(days),
            source,
            rng.choice([0, 7, 6000]),
            rng.choice(statuses),
        )
        for source, days in [("Transactions", 6), ("Prices", 25), ("transactions", 60)]
        for _ in range(70)
    ]
    checks = [
        (
            "RUN-1",
            name,
            checked,
            failed,
            100 * failed / checked if checked else 0.0,
            generate_timestamp(days),
        )
        for name, days in [("a", 3), ("A", 25), ("b", 200)]
        for checked, failed in rng.choices(
            [(0, 0), (30, 0), (30, 1), (30, 2), (30, 9)], k=40
        )
    ]
    return {
        tables.INGESTION_LOG: [
            *runs,
            *runs[::9],
            (datetime(2025, 6, 20), "Never", 0, "Failed: x"),
        ],
        tables.VALIDATION_LOG: [*checks, *checks[::9]],
    }


def _generate_star(rng):
    """Generate a star schema with unused dimension rows, orphaned facts and sparse 64-bit keys."""

    def generate_keys(count):
        return [MAX_KEY, *rng.sample(range(1, 500), count - 1)]

    days = [
        date(2025, 6, 30) - timedelta(days=offset)
        for offset in [*range(80), *range(80, 900, 23)]
    ]
    dates = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.month,
            (day.month + 2) // 3,
            day.year,
            day.isoweekday() % 7,
        )
        for day in days
    ]
    countries = ["XAB", "XCD", "XAB", None, "", "Unknown", "xab", "XZZ"]
    regions = list(zip(generate_keys(8), REGIONS, countries, [None] * 8))
    products = [
        (
            key,
            sku,
            rng.choice(CATEGORIES),
            None,
            rng.choice([10.0, 10.004, 0.0, 3.5, NAN, None]),
        )
        for key, sku in zip(generate_keys(40), SKUS)
    ]
    customers = [
        (key, name, rng.choice(["Standard", None]), None, rng.choice(CHANNELS))
        for key, name in zip(generate_keys(60), rng.sample(CUSTOMERS, 60))
    ]

    def generate_fact(index):
        customer_index = _choose_skewed(rng, range(57))
        preferred_product_keys = [
            product[0] for product in products[customer_index % 9 * 4 :][:5]
        ]
        return (
            f"t{index}",
            _choose_weighted(rng, [row[0] for row in dates[:-1]], [19990101], 0.98),
            _choose_weighted(
                rng, [customers[customer_index][0]], [None, ORPHAN_KEY], 0.95
            ),
            _choose_weighted(
                rng,
                preferred_product_keys,
                [None, ORPHAN_KEY, *(product[0] for product in products[:-1])],
            ),
            _choose_weighted(
                rng, [region[0] for region in regions[:-1]], [None, ORPHAN_KEY], 0.95
            ),
            rng.choice(REVENUES),
            rng.choice(UNITS),
            rng.choice(CHANNELS),
            rng.choice(REPS),
        )

    return {
        tables.DIM_DATE: dates,
        tables.DIM_REGION: regions,
        tables.DIM_PRODUCT: products,
        tables.DIM_CUSTOMER: customers,
        tables.FACTS: [generate_fact(index) for index in range(800)],
    }
