"""Builders for test rows and raw layers. All names and addresses are fictitious."""

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions.measures import MONEY
from tillhouse.sources.raw_schemas import RAW_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(7, 2),
}

DAY_ZERO = datetime.date(2000, 1, 1)


def day(number: int) -> datetime.date:
    """Return the date `number` days after 2000-01-01."""
    return DAY_ZERO + datetime.timedelta(number)


def date_key(date: datetime.date) -> int:
    """Return a date's surrogate key. Keys decrease as dates increase, to catch code that does arithmetic on them."""
    return 10_000_000 - 3 * date.toordinal()


def calendar(dates: Iterable[datetime.date]) -> list[dict]:
    """Build date dimension rows, with a holiday on the first of every month."""
    return [
        {
            "d_date_sk": date_key(date),
            "d_date_id": f"D{date}",
            "d_date": date,
            "d_year": date.year,
            "d_holiday": "Y" if date.day == 1 else "N",
            "d_following_holiday": "Y" if date.day == 2 else None,
            "d_weekend": "Y" if date.weekday() >= 5 else "N",
        }
        for date in dates
    ]


def line(
    ticket, item=1, customer=1, store=1, on=0, quantity=1, price="2.00", **columns
) -> dict:
    """Build a sales line with consistent amounts and a unit cost of 1.00, sold `on` days after `DAY_ZERO`."""
    price = Decimal(price)
    cost = Decimal("1.00")
    zero = Decimal("0.00")
    return {
        "ss_ticket_number": ticket,
        "ss_item_sk": item,
        "ss_customer_sk": customer,
        "ss_store_sk": store,
        "ss_sold_date_sk": None if on is None else date_key(day(on)),
        "ss_sold_time_sk": 36_000,
        "ss_quantity": quantity,
        "ss_wholesale_cost": cost,
        "ss_list_price": price,
        "ss_sales_price": price,
        "ss_ext_discount_amt": zero,
        "ss_ext_sales_price": price * quantity,
        "ss_ext_wholesale_cost": cost * quantity,
        "ss_ext_list_price": price * quantity,
        "ss_ext_tax": zero,
        "ss_coupon_amt": zero,
        "ss_net_paid": price * quantity,
        "ss_net_paid_inc_tax": price * quantity,
        "ss_net_profit": (price - cost) * quantity,
        **columns,
    }


def customer(key, first="Robin", last="Marsh", **columns) -> dict:
    return {
        "c_customer_sk": key,
        "c_customer_id": f"C{key}",
        "c_first_name": first,
        "c_last_name": last,
        **columns,
    }


def item(key, name="Kettle", category="Home", **columns) -> dict:
    return {
        "i_item_sk": key,
        "i_item_id": f"I{key}",
        "i_rec_start_date": day(-365),
        "i_product_name": name,
        "i_category": category,
        **columns,
    }


def store(key, name="Quayside", city="Aldwick", country="Northland", **columns) -> dict:
    return {
        "s_store_sk": key,
        "s_store_id": f"S{key}",
        "s_store_name": name,
        "s_city": city,
        "s_country": country,
        **columns,
    }


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write a raw table's rows to a single Parquet file. Columns missing from a row are null."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in RAW_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_raw_layer(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to `output_dir`. `date_dim` defaults to two years; other omitted tables are empty."""
    tables = {"date_dim": calendar(map(day, range(730))), **tables}
    for table_name in RAW_SCHEMAS:
        write_rows(
            output_dir / f"raw_{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(output_dir)
