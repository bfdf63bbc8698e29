"""Tests for sales line repair, cleansing and drift detection, using Python reference results and injected errors."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from operator import add, mul, sub
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import customer, line
from tests.comparison import to_sorted_rows
from tillhouse.plans.quality.cleansing import KEYS, cleanse, raw_cleanse
from tillhouse.plans.quality.drift import delivery_drift_check
from tillhouse.plans.quality.repair import repair_lines, sale_line_repair
from tillhouse.plans.quality.validation import failed_rules_expr
from tillhouse.plans.warehouse.fact import build_sales_fact
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import EXTRACT_SCHEMAS, STORE_SALES

pytestmark = pytest.mark.usefixtures("side_by_side")

EQUATIONS = [
    ("ext_wholesale_cost", "quantity", mul, "wholesale_cost"),
    ("ext_list_price", "quantity", mul, "list_price"),
    ("ext_sales_price", "quantity", mul, "sales_price"),
    ("ext_discount_amt", "ext_list_price", sub, "ext_sales_price"),
    ("net_paid", "ext_sales_price", sub, "coupon_amt"),
    ("net_paid_inc_tax", "net_paid", add, "ext_tax"),
    ("net_profit", "net_paid", sub, "ext_wholesale_cost"),
]


def derive_first_missing_value(row: dict) -> dict:
    for result, left, operation, right in EQUATIONS:
        columns = [f"ss_{name}" for name in (result, left, right)]
        missing = [name for name in columns if row[name] is None]
        if len(missing) == 1:
            # Each equation is linear in every variable, so the residuals at 0 and 1 are enough to solve it.
            trials = [
                [Fraction(x if row[name] is None else row[name]) for name in columns]
                for x in (0, 1)
            ]
            residual_0, residual_1 = (operation(a, b) - c for c, a, b in trials)
            scale = 1 if missing == ["ss_quantity"] else 100
            scaled_value = (
                scale * residual_0 / (residual_0 - residual_1)
                if residual_0 != residual_1
                else None
            )
            if (
                scaled_value is not None
                and scaled_value.denominator == 1
                and abs(scaled_value) < 10**7
            ):
                return {missing[0]: Decimal(scaled_value.numerator) / scale}
    return {}


def expected_repaired_rows(lines: list[dict]) -> list[tuple]:
    ticket_values, repaired = defaultdict(set), []
    for row in lines:
        for key in ("ss_sold_date_sk", "ss_store_sk", "ss_customer_sk"):
            ticket_values[row["ss_ticket_number"], key] |= {row.get(key)} - {None}
    for input_row in lines:
        row = {name: input_row.get(name) for name in STORE_SALES}
        row |= {
            key: min(values)
            for key in row
            if len(values := ticket_values[row["ss_ticket_number"], key]) == 1
        }
        while derived := derive_first_missing_value(row):
            row |= derived
        repaired.append(
            (*row.values(), sum(row[name] != input_row.get(name) for name in row))
        )
    return sorted(
        repaired, key=lambda row: [(value is not None, value) for value in row]
    )


def test_repair_fills_only_exactly_derivable_values(spark, make_raw):
    rng = Random(0)
    lines = generate_edge_case_tables()["store_sales"]
    for ticket in range(1000, 2500):
        # Generate rows with many nulls, inconsistent amounts, or amounts that would overflow.
        row = line(ticket // 2, store=rng.randrange(3), quantity=rng.choice([-3, 0, 7]))
        row[rng.choice(list(STORE_SALES)[11:])] = Decimal(
            rng.choice(["0.00", "0.10", "99999.99", "-50000.00"])
        )
        null_fields = {
            name: None
            for name in row
            if name != "ss_ticket_number" and rng.random() < 0.35
        }
        lines.append(row | null_fields)
    repaired_df = sale_line_repair(spark, make_raw(store_sales=lines).location)
    assert repaired_df.dtypes == [*STORE_SALES.items(), ("repaired_count", "int")]
    assert to_sorted_rows(repaired_df) == expected_repaired_rows(lines)
    assert (
        repair_lines(repaired_df.drop("repaired_count"))
        .filter("repaired_count > 0")
        .isEmpty()
    )


def test_cleanse_reconciles_row_counts_and_prevents_join_fanout(awkward, tmp_path):
    report = {row.table_name: row for row in cleanse(awkward, str(tmp_path)).collect()}
    clean_layer = RawLayer(awkward.spark, str(tmp_path))
    for table, schema in EXTRACT_SCHEMAS.items():
        input_rows, clean_rows = to_sorted_rows(awkward.read(table)), to_sorted_rows(
            clean_layer.read(table)
        )
        quarantine_df = awkward.spark.read.parquet(str(tmp_path / "quarantine" / table))
        if table in KEYS:
            ranked_rows = sorted(
                set(input_rows),
                key=lambda row: (row.count(None), [(v is None, v) for v in row]),
                reverse=True,
            )
            assert clean_rows == sorted(
                {row[0]: row for row in ranked_rows if row[0] is not None}.values()
            )
            repaired_count = 0
        else:
            repaired_rows = expected_repaired_rows(
                [dict(zip(schema, row)) for row in set(input_rows)]
            )
            assert to_sorted_rows(
                clean_layer.sales.union(quarantine_df.drop("reasons"))
            ) == [row[:-1] for row in repaired_rows]
            assert (
                clean_layer.sales.filter(failed_rules_expr() != "").isEmpty()
                and quarantine_df.filter(failed_rules_expr() == "").isEmpty()
            )
            repaired_count = sum(row[-1] > 0 for row in repaired_rows)
        distinct_count = len(set(input_rows))
        null_count = sum(row.count(None) for row in clean_rows)
        assert report[table][1:] == (
            len(input_rows),
            len(input_rows) - distinct_count,
            repaired_count,
            distinct_count - len(clean_rows),
            len(clean_rows),
            null_count,
        )
        assert clean_layer.read_as_stored(table).dtypes == list(schema.items())
    assert build_sales_fact(clean_layer).count() == clean_layer.sales.count()


def test_invalid_dimension_rows_are_quarantined_with_reasons(make_raw, tmp_path):
    raw = make_raw(
        customer=[
            customer(1, "Ada", None),
            customer(1, "Zia"),
            customer(1, "Noor"),
            customer(None),
        ]
    )
    cleanse(raw, str(tmp_path))
    quarantine_df = raw.spark.read.parquet(str(tmp_path / "quarantine" / "customer"))
    assert dict(to_sorted_rows(quarantine_df, "c_first_name", "reasons")) == {
        "Ada": "repeated_key",
        "Zia": "repeated_key",
        "Robin": "missing_key",
    }
    with pytest.raises(ValueError, match="overwrite"):
        cleanse(raw, raw.location)


def test_cleansing_empty_extract_produces_empty_tables(spark, locations):
    assert to_sorted_rows(raw_cleanse(spark, locations["empty"])) == [
        (table, *[0] * 6) for table in sorted(EXTRACT_SCHEMAS)
    ]


def test_drift_check_flags_prices_delivered_in_cents(spark, make_raw):
    def make_lines(price_factor: int, **columns) -> list[dict]:
        return [
            line(n, price=str((1 + n % 4) * price_factor), **columns) for n in range(40)
        ]

    raw = make_raw(
        store_sales=make_lines(1) * 3,
        store_sales_delta=make_lines(1, delivery_no=1) + make_lines(100, delivery_no=2),
    )
    drift_df = delivery_drift_check(spark, raw.location).filter(
        "column_name IN ('ss_quantity', 'ss_sales_price')"
    )
    assert to_sorted_rows(
        drift_df, "delivery_no", "column_name", "distance", "is_drifted"
    ) == [
        (1, "ss_quantity", 0, False),
        (1, "ss_sales_price", 0, False),
        (2, "ss_quantity", 0, False),
        (2, "ss_sales_price", 1, True),
    ]
