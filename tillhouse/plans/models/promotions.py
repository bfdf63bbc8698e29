"""Estimate the incremental units and profit of each promotion.

Not all promoted sales are incremental: many would have happened anyway, for the same product or another
in its category. To account for this, every product in a promoted category is compared with its expected
sales without the promotion.

1. A product's *baseline* is the time when it was not promoted: preferably when its whole category had no
   promotions, otherwise when the active promotions excluded it. Promotions are inferred from sales lines, so
   an interval qualifies only if it has enough lines that having no promoted ones is unlikely to be chance.
2. A store's *traffic* in each period is estimated from the products not promoted in that period. It controls
   for seasonality, day-of-week effects, and store openings and closures.
3. Expected sales are baseline sales per unit of traffic, multiplied by the period's traffic. A promoted
   product's uplift is attributed to its promotions. The uplift of other products in the category, which is
   negative under cannibalization, is split among all active promotions in that category.

Without a baseline, a product's incremental line count cannot be estimated. Its uplift is then limited to the
difference between its promoted and regular lines. `baseline_share` reports the share of lines with a baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.defaults import UNKNOWN, UNKNOWN_KEY, key_or_unknown
from tillhouse.functions.measures import sum_money, safe_divide, sum_or_zero
from tillhouse.functions.text import folded
from tillhouse.operators.lookup import lookup
from tillhouse.operators.series import DAY, explode_date_range
from tillhouse.plans.star import (
    ITEM,
    PRODUCT,
    read_dated_lines,
    build_item_product_mapping,
    with_product_columns,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.scratch import materialize

PROMOTION = "ss_promo_sk"
MEASURES = ("lines", "units", "squared_units", "profit")

# Baseline types in order of preference: no promotions in the category, or none on the product.
QUIET_CATEGORY, LEFT_OUT = 1, 2

# Per-category probability of accepting any interval as a baseline when it lacks promoted lines only by chance.
FALSE_BASELINE_PROBABILITY = 0.01

# Traffic and product sales rates are fitted alternately until the traffic estimate converges.
TURNS_PER_STEP, MAX_STEPS, TOLERANCE = 4, 12, 1e-5


def promotion_effects(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return the sales, displaced sales and net uplift of each promotion in the dated sales lines.

    `baseline_share` is the share of the promotion's lines whose product has a baseline. `extra_units_stderr`
    accounts for sampling error in the promotion period, the baseline and the traffic estimate.
    """
    sales = materialize(_daily_sales(lines, items))
    date_bounds = F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date")
    promotions = materialize(
        sales.dropna(subset=PROMOTION)
        .groupBy(PROMOTION, "category")
        .agg(*date_bounds, *_measure_sum_exprs())
    )
    intervals = materialize(_build_promotion_intervals(sales, promotions))
    sales = lookup(sales, intervals, ["category", DAY])
    product_groups = materialize(_group_products_by_baseline(sales))
    sales = materialize(
        lookup(sales, product_groups.drop("off"), ["category", PRODUCT])
        .groupBy("category", PRODUCT, "shelf", "store", "period", PROMOTION)
        .agg(*_measure_sum_exprs())
    )
    periods = intervals.select("category", "spell", "period").distinct()
    panel = _estimate_baselines(_build_sales_panel(sales, product_groups, periods))

    baseline_keys = panel.select("shelf", "store").distinct()
    sales_without_baseline = lookup(
        sales.dropna(subset=PROMOTION), baseline_keys, ["shelf", "store"], "left_anti"
    )
    uplift = _attribute_uplift(
        panel, _compute_attribution_weights(sales, promotions, periods)
    ).unionByName(_compute_line_size_uplift(sales_without_baseline, sales))
    uplift = uplift.groupBy(PROMOTION).agg(
        *(sum_or_zero(name).alias(name) for name in uplift.columns[1:])
    )
    promotion_totals = promotions.groupBy(PROMOTION).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("lines").alias("line_count"),
        F.sum("units").alias("quantity"),
        sum_money("profit").alias("net_profit"),
    )
    return promotion_totals.join(uplift, PROMOTION).select(
        *promotion_totals.columns,
        (F.col("quantity") - F.col("extra_units")).alias("displaced_units"),
        (F.col("net_profit") - F.col("extra_profit")).alias("displaced_profit"),
        "extra_units",
        "extra_profit",
        F.sqrt("variance").alias("extra_units_stderr"),
        (1 - F.col("unmeasured_lines") / F.col("line_count")).alias("baseline_share"),
    )


def _measure_sum_exprs() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in MEASURES]


def _daily_sales(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate MEASURES by category, product, store, day and promotion."""
    products = materialize(build_item_product_mapping(items))
    versions = with_product_columns(ITEM.by_line_key(items, "i_category"), products)
    categories = versions.groupBy(PRODUCT).agg(
        F.min(folded("i_category")).alias("category")
    )
    quantity = F.col("ss_quantity")
    measures = dict(
        zip(MEASURES, (F.lit(1), quantity, F.pow(quantity, 2), F.col("ss_net_profit")))
    )
    return (
        with_product_columns(
            lines.fillna({ITEM.line_key: UNKNOWN_KEY}),
            lookup(products, categories, PRODUCT),
        )
        .fillna(UNKNOWN.lower(), "category")
        .withColumns(measures)
        .groupBy(
            "category",
            PRODUCT,
            key_or_unknown("ss_store_sk").alias("store"),
            DAY,
            PROMOTION,
        )
        .agg(*_measure_sum_exprs())
    )


def _build_promotion_intervals(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Map each category and day to the start dates of its `spell` and `period`.

    A category's active promotions are constant within a spell; those of all categories are constant within a period.
    """
    categories = sales.groupBy("category").agg(
        F.min(DAY).alias("first"), F.max(DAY).alias("last")
    )
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in categories.agg(F.min("first"), F.max("last")).first()
    )
    change_dates = promotions.select(
        "category",
        F.explode(F.array("first_date", F.date_add("last_date", 1))).alias(DAY),
    )
    return (
        categories.select("category", explode_date_range(start_date, end_date))
        .join(
            change_dates.distinct().withColumn("change", F.col(DAY)),
            ["category", DAY],
            "left",
        )
        .withColumn(
            "spell",
            F.coalesce(
                F.max("change").over(Window.partitionBy("category").orderBy(DAY)),
                start_date,
            ),
        )
        .select(
            "category",
            DAY,
            "spell",
            F.max("spell").over(Window.partitionBy(DAY)).alias("period"),
        )
    )


def _group_products_by_baseline(sales: DataFrame) -> DataFrame:
    """Return products that have a baseline, with `off` mapping each unpromoted spell to its baseline type.

    Products with the same baseline spells and promotions share a group ID (`shelf`) and are estimated together.
    """
    line_count = F.col("lines")
    promoted_count = F.col("promoted")
    product_spells = materialize(
        sales.groupBy("category", PRODUCT, "spell").agg(
            F.sum(line_count).alias("lines"),
            sum_or_zero(F.when(F.isnotnull(PROMOTION), line_count)).alias("promoted"),
            F.collect_set(PROMOTION).alias("promotions"),
        )
    )

    def find_baseline_spells(df: DataFrame, *keys: str) -> DataFrame:
        promoted_share = safe_divide(
            F.sum(promoted_count), F.sum(F.when(promoted_count > 0, line_count))
        )
        category_stats = df.groupBy("category").agg(
            F.coalesce(promoted_share, F.lit(1)).alias("share"),
            F.count("*").alias("tests"),
        )
        adjusted_p_value = F.col("tests") * F.pow(1 - F.col("share"), line_count)
        baselines = lookup(
            df.filter(promoted_count == 0), category_stats, "category"
        ).filter(adjusted_p_value < FALSE_BASELINE_PROBABILITY)
        return baselines.groupBy("category", *keys).agg(
            F.sort_array(F.collect_list("spell"))
        )

    category_spells = product_spells.groupBy("category", "spell").agg(
        F.sum(line_count).alias("lines"), F.sum(promoted_count).alias("promoted")
    )
    promotions = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("promotions")))
    ).alias("promotions")
    products = (
        product_spells.groupBy("category", PRODUCT)
        .agg(promotions)
        .join(
            find_baseline_spells(product_spells, PRODUCT).toDF(
                "category", PRODUCT, "left_out"
            ),
            ["category", PRODUCT],
            "left",
        )
    )
    category_baselines, product_baselines = (
        F.coalesce(name, F.array()) for name in ("quiet", "left_out")
    )
    baseline_spells = F.array_union(category_baselines, product_baselines)
    baseline_types = F.transform(
        baseline_spells,
        lambda day: F.when(
            F.array_contains(category_baselines, day), QUIET_CATEGORY
        ).otherwise(LEFT_OUT),
    )
    group_id = F.xxhash64("category", "promotions", baseline_spells)
    baseline_map = F.map_from_arrays(baseline_spells, baseline_types)
    return (
        lookup(
            products,
            find_baseline_spells(category_spells).toDF("category", "quiet"),
            "category",
        )
        .filter(F.size(baseline_spells) > 0)
        .select("category", PRODUCT, group_id.alias("shelf"), baseline_map.alias("off"))
    )


def _build_sales_panel(
    sales: DataFrame, product_groups: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build a sales panel by store, product group and period with store sales, with an initial `traffic` estimate.

    Per store, `is_baseline` flags rows with their group's best baseline type, and `is_control` their period's best.
    """
    regular_lines = sum_or_zero(F.when(F.isnull(PROMOTION), F.col("lines"))).cast(
        "double"
    )
    initial_traffic = F.coalesce(
        F.nullif(regular_lines, F.lit(0)), F.sum("lines")
    ).alias("traffic")
    group_sales = (
        sales.dropna(subset="shelf")
        .groupBy("category", "shelf", "store", "period")
        .agg(*_measure_sum_exprs())
    )
    baseline_spells = product_groups.groupBy("shelf").agg(F.first("off").alias("off"))
    baseline_spells = baseline_spells.select(
        "shelf", F.explode("off").alias("spell", "kind")
    )

    def has_best_baseline_type(key: str) -> Column:
        return (
            F.col("kind") == F.min("kind").over(Window.partitionBy("store", key))
        ).eqNullSafe(True)

    panel_keys = lookup(
        group_sales.select("category", "shelf", "store").distinct(), periods, "category"
    )
    return materialize(
        lookup(
            panel_keys,
            sales.groupBy("store", "period").agg(initial_traffic),
            ["store", "period"],
            "inner",
        )
        .join(group_sales, ["category", "shelf", "store", "period"], "left")
        .fillna(0, list(MEASURES))
        .join(baseline_spells, ["shelf", "spell"], "left")
        .withColumns(
            {
                "is_baseline": has_best_baseline_type("shelf"),
                "is_control": has_best_baseline_type("period"),
            }
        )
    )


def _baseline_sum(column: str) -> Column:
    return F.sum(F.when(F.col("is_baseline"), F.col(column))).over(
        Window.partitionBy("store", "shelf")
    )


def _control_sum(column: str) -> Column:
    return F.sum(F.when(F.col("is_control"), F.col(column))).over(
        Window.partitionBy("store", "period")
    )


def _estimate_baselines(panel: DataFrame) -> DataFrame:
    """Fit traffic and return rows with a baseline, adding baseline totals and `scale` (traffic / baseline traffic)."""
    fitted = panel.filter("is_baseline OR is_control")
    for _ in range(MAX_STEPS):
        for _ in range(TURNS_PER_STEP):
            fitted = fitted.withColumn(
                "rate", safe_divide(_baseline_sum("lines"), _baseline_sum("traffic"))
            )
            traffic = F.coalesce(
                safe_divide(_control_sum("lines"), _control_sum("rate")), "traffic"
            )
            fitted = fitted.withColumns(
                {"earlier": F.col("traffic"), "traffic": traffic}
            )
        fitted = materialize(fitted)
        if fitted.filter(
            F.abs(F.col("traffic") - F.col("earlier")) > TOLERANCE * F.col("traffic")
        ).isEmpty():
            break

    control_lines = F.sum(F.when(F.col("is_control"), F.col("lines"))).alias(
        "control_lines"
    )
    traffic = fitted.groupBy("store", "period").agg(
        F.max("traffic").alias("fitted"), control_lines
    )
    return materialize(
        lookup(panel, traffic, ["store", "period"])
        .withColumn("traffic", F.coalesce("fitted", "traffic"))
        .withColumn("control_lines", F.coalesce("control_lines", "traffic"))
        .withColumns(
            {
                f"baseline_{name}": _baseline_sum(name).cast("double")
                for name in MEASURES
            }
        )
        .withColumn("scale", safe_divide(F.col("traffic"), _baseline_sum("traffic")))
        .dropna(subset="scale")
    )


def _compute_attribution_weights(
    sales: DataFrame, promotions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute each active promotion's attribution weight (`part`) per product group and period.

    Weights are proportional to the promotion's lines per day in the group, falling back to those in the category.
    """
    duration_days = (F.datediff("last_date", "first_date") + 1).alias("length")
    active_dates = explode_date_range(F.col("first_date"), F.col("last_date"))
    active_promotions = promotions.select(
        PROMOTION, "category", "lines", duration_days, active_dates
    ).withColumnRenamed(DAY, "period")
    active_promotions = active_promotions.join(periods, ["category", "period"])
    group_sales = sales.dropna(subset="shelf")
    group_line_counts = group_sales.groupBy("shelf", PROMOTION).agg(
        F.sum("lines").alias("own_lines")
    )

    def daily_rate_share(count_column: str) -> Column:
        daily_rate = F.zeroifnull(count_column) / F.col("length")
        return safe_divide(
            daily_rate, F.sum(daily_rate).over(Window.partitionBy("shelf", "period"))
        )

    return (
        lookup(
            group_sales.select("category", "shelf").distinct(),
            active_promotions,
            "category",
            "inner",
        )
        .join(group_line_counts, ["shelf", PROMOTION], "left")
        .select(
            "shelf",
            "period",
            PROMOTION,
            F.coalesce(daily_rate_share("own_lines"), daily_rate_share("lines")).alias(
                "part"
            ),
        )
    )


def _attribute_uplift(panel: DataFrame, attribution_weights: DataFrame) -> DataFrame:
    """Attribute each panel row's uplift (actual minus expected sales) and its variance to promotions."""
    weight, scale = F.col("part"), F.col("scale")
    scaled_weight = weight * scale
    expected_units = scaled_weight * F.col("baseline_units")

    def uplift_expr(measure: str) -> Column:
        return (
            weight * F.col(measure) - scaled_weight * F.col(f"baseline_{measure}")
        ).alias(f"extra_{measure}")

    # Baseline error is correlated across a group's periods, and traffic error across a period's groups.
    group_window, period_window = (
        Window.partitionBy(PROMOTION, "store", key) for key in ("shelf", "period")
    )
    sales_variance = (
        scaled_weight
        * (weight + F.sum(scaled_weight).over(group_window))
        * F.col("baseline_squared_units")
    )
    traffic_variance = F.zeroifnull(
        safe_divide(
            expected_units * F.sum(expected_units).over(period_window),
            F.col("control_lines"),
        )
    )
    return panel.join(attribution_weights, ["shelf", "period"]).select(
        PROMOTION,
        uplift_expr("units"),
        uplift_expr("profit"),
        (sales_variance + traffic_variance).alias("variance"),
        F.lit(0).alias("unmeasured_lines"),
    )


def _compute_line_size_uplift(promoted_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the uplift of promoted lines over the product's mean regular line, falling back to the category's."""
    promoted_sales = promoted_sales.groupBy(PROMOTION, "category", PRODUCT).agg(
        *_measure_sum_exprs()
    )
    for key in (PRODUCT, "category"):
        regular_sales = (
            sales.filter(F.isnull(PROMOTION))
            .groupBy(key)
            .agg(F.struct(*_measure_sum_exprs()).alias(f"by_{key}"))
        )
        promoted_sales = lookup(promoted_sales, regular_sales, key)
    reference_totals = F.coalesce(f"by_{PRODUCT}", "by_category", F.struct(*MEASURES))
    line_count = F.col("lines")
    means = {
        name: safe_divide(reference_totals[name], reference_totals["lines"])
        for name in MEASURES
    }
    units_variance = F.greatest(
        means["squared_units"] - F.pow(means["units"], 2), F.lit(0)
    )
    return promoted_sales.select(
        PROMOTION,
        *(
            (F.col(name) - line_count * means[name]).alias(f"extra_{name}")
            for name in ("units", "profit")
        ),
        (
            line_count * units_variance * (1 + line_count / reference_totals["lines"])
        ).alias("variance"),
        line_count.alias("unmeasured_lines"),
    )


def promotion_uplift(spark: SparkSession, location: str) -> DataFrame:
    """Estimate incremental units and profit per promotion, net of seasonality, store effects and cannibalization."""
    raw = RawLayer(spark, location)
    return promotion_effects(read_dated_lines(raw), raw.items)
