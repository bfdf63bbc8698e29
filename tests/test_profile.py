"""Test the null profile against counts computed in plain Python."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_sorted_rows
from tillhouse.plans.quality.nulls import raw_null_profile

# Key columns that default to -1, by raw table.
KEYS = {
    "raw_store_sales": {
        "ss_customer_sk",
        "ss_sold_date_sk",
        "ss_item_sk",
        "ss_store_sk",
    },
    "raw_customer": {"c_customer_sk"},
    "raw_item": {"i_item_sk"},
    "raw_store": {"s_store_sk"},
    "raw_date_dim": {"d_date_sk"},
}
DEFAULTS = {pa.string(): "UNKNOWN", pa.date32(): datetime.date(1990, 1, 1)}


@pytest.mark.parametrize("layer", ["realistic", "awkward", "empty"])
def test_counts_nulls_and_defaults_for_every_raw_column(spark, locations, layer):
    expected = []
    for name, keys in KEYS.items():
        table = pq.read_table(f"{locations[layer]}/{name}.parquet")
        for field in table.schema:
            values = table[field.name].to_pylist()
            default = -1 if field.name in keys else DEFAULTS.get(field.type, 0)
            expected.append(
                (
                    name,
                    field.name,
                    len(values),
                    values.count(None),
                    values.count(default),
                )
            )
    assert len(expected) == 120
    assert to_sorted_rows(raw_null_profile(spark, locations[layer])) == sorted(expected)
