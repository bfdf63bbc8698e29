"""Generate a small synthetic raw layer made up largely of edge cases.

Nearly every column has nulls. Keys are duplicated, missing, negative or equal to a default. Strings
differ only in case, whitespace or Unicode normalization. The calendar has gaps, and real sales fall on the
default date, 1990-01-01. One hot customer, item, store and ticket each account for about a third of the lines.
"""

import datetime
from collections.abc import Collection, Sequence
from decimal import Decimal
from random import Random

from tests.builders import DAY_ZERO, calendar, customer, day, item, line, store

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "Ash",
    "ash",
    " Ash ",
    "",
    "UNKNOWN",
    "Unknown",
    "O'Neil",
    "Café",
    "Café",
    "Ａ",
    "\U0001d400",
]

KEYS = [1, -1, 0, -7, 2**40, *range(2, 40)]
STORE_KEYS = KEYS[:8]

DEFAULT_DAY = (datetime.date(1990, 1, 1) - DAY_ZERO).days
SALE_DAYS = [DEFAULT_DAY - 2, DEFAULT_DAY, *range(150), *range(170, 420)]
MISSING_CALENDAR_DAYS = {17, 200, 201}


def _skewed_choice(rng: Random, values: Sequence):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _add_nulls_and_duplicates(
    rng: Random, rows: list[dict], required_columns: Collection[str]
) -> list[dict]:
    """Return the rows in random order, with exact duplicates added and nulls injected outside `required_columns`."""
    rows = [
        {
            name: value
            for name, value in row.items()
            if name in required_columns or rng.random() > 0.07
        }
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _lines(
    rng: Random, tickets: Sequence[int], days: Sequence[int], num_rows: int, **columns
) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        ticket = _skewed_choice(rng, tickets)
        # Most lines of a ticket share the same customer, store and date.
        header_rng = (
            rng
            if ticket == tickets[0] or rng.random() < 0.1
            else Random(f"{ticket} {columns}")
        )
        store_key = _skewed_choice(header_rng, STORE_KEYS)
        rows.append(
            line(
                ticket,
                item=_skewed_choice(rng, KEYS),
                customer=_skewed_choice(header_rng, KEYS),
                store=store_key,
                on=header_rng.choice(days),
                quantity=rng.choice([-3, 0, 1, 1, 2, 5, 90]),
                price=rng.choice(["0.00", "0.01", "2.50", "1111.11"]),
                ss_list_price=Decimal(rng.choice(["2.50", "3.10"])),
                ss_sold_time_sk=rng.choice([-1, 0, 3599, 3600, 86_399, 86_400]),
                ss_promo_sk=rng.choice([None, None, 1, 2]),
                **columns,
            )
        )
    return _add_nulls_and_duplicates(rng, rows, ["ss_ticket_number", *columns])


def _random_customer(rng: Random, key: int, **columns) -> dict:
    return customer(
        key,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        c_email_address=_skewed_choice(
            rng, ["none@example.org", "", *(f"P{n}@example.org " for n in range(40))]
        ),
        c_login=rng.choice(
            [" ", f"p{rng.randrange(40)}@example.org", f"User{rng.randrange(30)}"]
        ),
        c_birth_year=1970,
        c_birth_month=rng.choice([1, 13]),
        c_birth_day=1,
        **columns,
    )


def _random_item(
    rng: Random, key: int, categories: Sequence[str] = TEXTS, **columns
) -> dict:
    return item(
        key,
        rng.choice(TEXTS) + rng.choice(["", "", str(key)]),
        rng.choice(categories),
        i_item_id=_skewed_choice(rng, TEXTS),
        i_rec_start_date=day(rng.choice([-400, 0, 100, 101, 300])),
        i_rec_end_date=rng.choice([None, day(-1), day(99), day(100)]),
        i_current_price=Decimal(rng.choice(["-1.00", "0.00", "4.20"])),
        i_item_desc=" ".join(rng.sample(TEXTS, 3)),
        **columns,
    )


def _random_store(rng: Random, key: int) -> dict:
    return store(
        key,
        *rng.choices(TEXTS, k=3),
        s_store_id=rng.choice(TEXTS[:3]),
        s_rec_start_date=day(rng.choice([0, 100])),
        s_rec_end_date=rng.choice([None, day(50), day(99)]),
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    initial_keys = [*KEYS[:30], 1, 2, 2, None, None]
    late_arriving_keys = KEYS[30:36]

    sales = _lines(rng, range(-5, 300), SALE_DAYS, 1500)
    sales += [
        {"ss_ticket_number": 300},
        line(301, store=90, on=5),
        line(302, store=91, on=3),
    ]
    sales += [
        line(303, store=91, on=40),
        line(304, store=91, on=160),
        line(305, price="99999.99"),
    ]

    # These updates move store 90's only sale and store 91's first and last sales to store 92, then to store 93.
    sales_delta = [
        line(ticket, store=92, on=60, delivery_no=2) for ticket in (301, 302, 304)
    ]
    sales_delta += [
        line(ticket, store=93, on=430, delivery_no=5) for ticket in (301, 302, 304)
    ]
    for delivery_no in (1, 2, 5):
        tickets = [*rng.sample(range(20), 5), *rng.sample(range(400, 420), 8)]
        sales_delta += _lines(
            rng, tickets, range(380, 440), 40, delivery_no=delivery_no
        )

    customer_delta = [
        _random_customer(rng, key, delivery_no=delivery_no)
        for delivery_no in (1, 2, 5)
        for key in (2, *rng.sample(KEYS[6:], 9))
    ]
    item_delta = [
        _random_item(rng, key, ["Garden", *TEXTS], delivery_no=rng.choice([1, 2, 5]))
        for key in (2, *late_arriving_keys, *range(100, 112))
    ]
    days = [
        *range(DEFAULT_DAY - 5, DEFAULT_DAY + 5),
        *(n for n in range(-10, 480) if n not in MISSING_CALENDAR_DAYS),
    ]
    return {
        "date_dim": calendar(map(day, days)),
        "store_sales": sales,
        "customer": _add_nulls_and_duplicates(
            rng,
            [_random_customer(rng, key) for key in (*initial_keys, *range(50, 120))],
            ["c_customer_id"],
        ),
        "item": _add_nulls_and_duplicates(
            rng,
            [_random_item(rng, key) for key in (*initial_keys, 50, 51)],
            ["i_item_id"],
        ),
        "store": _add_nulls_and_duplicates(
            rng,
            [_random_store(rng, key) for key in (*STORE_KEYS[:6], 1, None, 50)],
            ["s_store_id"],
        ),
        "store_sales_delta": sales_delta,
        "customer_delta": _add_nulls_and_duplicates(
            rng, customer_delta, ["c_customer_sk", "c_customer_id", "delivery_no"]
        ),
        "item_delta": _add_nulls_and_duplicates(
            rng,
            item_delta,
            ["i_item_sk", "i_item_id", "i_rec_start_date", "delivery_no"],
        ),
    }
