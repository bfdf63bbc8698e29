"""Star schema metadata, and helpers for joining sale lines to their four dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.defaults import date_or_unknown, is_unknown, key_or_unknown
from tillhouse.operators.cleaning import fill_nulls
from tillhouse.operators.lookup import lookup
from tillhouse.operators.series import DAY
from tillhouse.sources.raw import RawLayer


@dataclass(frozen=True)
class Dimension:
    """A dimension's raw `table`, surrogate `key`, sales foreign key (`line_key`) and name columns (`names`)."""

    table: str
    key: str
    line_key: str
    names: tuple[str, ...] = ()

    @property
    def raw_name(self) -> str:
        """The name of the raw table as shown in reports."""
        return f"raw_{self.table}"

    @property
    def warehouse_name(self) -> str:
        """The name of the dimension table in the warehouse."""
        return f"d_{self.table}"

    @property
    def audit_name(self) -> str:
        """The name of the warehouse audit table for members without sales."""
        return f"d_{self.table}_invalid"

    @property
    def unknown_names(self) -> Column:
        """The number of name columns in a row that are null or 'UNKNOWN'."""
        return sum(is_unknown(name).cast("int") for name in self.names)

    def sold_keys(self, sales: DataFrame) -> DataFrame:
        """Return the distinct keys referenced by raw lines, fact rows or rollup rows, mapping null to -1."""
        return sales.select(key_or_unknown(self.line_key).alias(self.key)).distinct()

    def by_line_key(self, dim_df: DataFrame, *columns: str) -> DataFrame:
        """Select the dimension key, aliased to the sales foreign key, along with `columns`."""
        return dim_df.select(F.col(self.key).alias(self.line_key), *columns)


CUSTOMER = Dimension(
    "customer", "c_customer_sk", "ss_customer_sk", ("c_first_name", "c_last_name")
)
DATE = Dimension("date_dim", "d_date_sk", "ss_sold_date_sk")
ITEM = Dimension("item", "i_item_sk", "ss_item_sk", ("i_product_name",))
STORE = Dimension("store", "s_store_sk", "ss_store_sk", ("s_store_name",))

DIMENSIONS = (CUSTOMER, DATE, ITEM, STORE)
NAMED_DIMENSIONS = (CUSTOMER, ITEM, STORE)
LINE_KEYS = tuple(dimension.line_key for dimension in DIMENSIONS)

# Durable product key: the minimum item key across all versions of the product.
PRODUCT = "product_sk"


def fill_line_nulls(lines: DataFrame) -> DataFrame:
    """Fill null customer, date, item and store keys with -1, and other numeric nulls with 0."""
    return fill_nulls(lines, LINE_KEYS)


def with_sale_date(
    lines: DataFrame, calendar: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `ss_d_date` from the calendar. Unmatched lines get null, or are dropped if `how` is "inner"."""
    date_lookup = DATE.by_line_key(calendar, "d_date").withColumnRenamed("d_date", DAY)
    return lookup(lines, date_lookup, DATE.line_key, how)


def clean_lines(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fill nulls in the sale lines and add `ss_d_date`, defaulting to 1990-01-01 for unknown dates."""
    return with_sale_date(fill_line_nulls(lines), calendar).withColumn(
        DAY, date_or_unknown(DAY)
    )


def read_dated_lines(raw: RawLayer, *required_columns: str) -> DataFrame:
    """Read the raw sale lines that have a known date, added as `ss_d_date`, and no nulls in `required_columns`."""
    lines = raw.sales
    for column in required_columns:
        lines = lines.filter(F.col(column).isNotNull())
    return with_sale_date(lines, raw.calendar, "inner")


def get_product_names(items: DataFrame) -> DataFrame:
    """Return the minimum known `i_product_name` per `ss_item_sk`, omitting keys with no known name."""
    named_items = ITEM.by_line_key(items, "i_product_name").filter(
        ~is_unknown("i_product_name")
    )
    return named_items.groupBy(ITEM.line_key).agg(
        F.min("i_product_name").alias("i_product_name")
    )


def build_item_product_mapping(items: DataFrame) -> DataFrame:
    """Map each `ss_item_sk` to its `i_item_id` and `product_sk`, using the minimum business key if it has several."""
    versions = ITEM.by_line_key(items, "i_item_id").dropna(subset=ITEM.line_key)
    item_ids = versions.groupBy(ITEM.line_key).agg(
        F.min("i_item_id").alias("i_item_id")
    )
    return lookup(
        item_ids,
        item_ids.groupBy("i_item_id").agg(F.min(ITEM.line_key).alias(PRODUCT)),
        "i_item_id",
    )


def with_product_columns(df: DataFrame, product_mapping: DataFrame) -> DataFrame:
    """Join the output of `build_item_product_mapping` on item key. For orphans, `product_sk` falls back to that key."""
    return lookup(df, product_mapping, ITEM.line_key).withColumn(
        PRODUCT, F.coalesce(PRODUCT, ITEM.line_key)
    )


def get_store_ids(stores: DataFrame) -> DataFrame:
    """Map each `ss_store_sk` to its minimum business key (`store`), which is shared by all versions of the store."""
    return (
        STORE.by_line_key(stores, "s_store_id")
        .groupBy(STORE.line_key)
        .agg(F.min("s_store_id").alias("store"))
    )
