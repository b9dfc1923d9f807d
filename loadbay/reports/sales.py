"""Reports computed directly from the sales export lines. Monetary values are summed exactly, as decimals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.numbers import MONEY_TOTAL_TYPE, ratio, to_money
from loadbay.operators.frames import join_summary, with_fields
from loadbay.operators.orders import filter_valid
from loadbay.operators.sales import parse_sale_lines, sale_day
from loadbay.session import materialize

_MASK_BITS = 63


def _get_sales_with_revenue(lines: DataFrame) -> DataFrame:
    sales = filter_valid(parse_sale_lines(lines))
    typed_sales = with_fields(
        sales,
        F.struct(
            to_money(F.col("price_text")).alias("price"), sale_day().alias("sale_day")
        ),
    )
    return typed_sales.where("price IS NOT NULL").withColumn(
        "revenue", F.col("quantity") * F.col("price")
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Return line count, units and revenue per day and product. Sales with no parseable date get a null ``sale_day``."""
    return (
        _get_sales_with_revenue(lines)
        .groupBy("sale_day", "product")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


def top_products(lines: DataFrame, *, places: int = 10) -> DataFrame:
    """Return each month's top products by revenue, with their share of that month's total revenue."""
    monthly = (
        _get_sales_with_revenue(lines)
        .where("sale_day IS NOT NULL")
        .groupBy(F.trunc("sale_day", "month").alias("sale_month"), "product")
        .agg(F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"))
    )
    # Spark applies the top-N limit within each task before shuffling by month.
    rank = F.row_number().over(
        Window.partitionBy("sale_month").orderBy(F.desc("revenue"), "product")
    )
    top_ranked = monthly.withColumn("place", rank).where(F.col("place") <= places)
    totals = monthly.groupBy("sale_month").agg(F.sum("revenue").alias("month_revenue"))
    share = ratio(F.col("revenue"), F.col("month_revenue")).alias("share")
    return join_summary(top_ranked, totals, ["sale_month"]).select(
        "sale_month", "place", "product", "revenue", share
    )


def _generate_basket_pairs(
    items: DataFrame, basket_sizes: DataFrame, tile: int
) -> DataFrame:
    """Generate the sorted product pairs in each ``basket``, salting the self-join for baskets larger than ``tile``."""
    items = join_summary(items, basket_sizes.where("count >= 2"), ["basket"])
    num_tiles = f"ceil(count / {tile})"
    left = items.selectExpr(
        "basket",
        f"pmod(xxhash64(product), {num_tiles}) AS tile",
        "product AS product_a",
    )
    right = items.selectExpr(
        "basket",
        f"explode(sequence(0, {num_tiles} - 1)) AS tile",
        "product AS product_b",
    )
    return (
        left.join(right, ["basket", "tile"])
        .where("product_a < product_b")
        .select("product_a", "product_b")
    )


def _intersect_large_baskets(products: DataFrame, num_large_baskets: int) -> DataFrame:
    """Build a synthetic ``basket`` from the intersection of each pair of large baskets."""
    pair_masks = ", ".join(
        f"{1 << i | 1 << j}L" for i in range(num_large_baskets) for j in range(i)
    )
    basket_expr = f"explode(filter(array({pair_masks}), mask -> (giants & mask) = mask)) AS basket"
    return products.where("bit_count(giants) >= 2").selectExpr("product", basket_expr)


def bought_together(lines: DataFrame, *, tile: int = 256) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets (sales), with their lift.

    Enumerating a large basket's pairs is quadratic and mostly wasted, since one co-occurrence is below the minimum
    support. The largest baskets with more than ``tile`` products are therefore never expanded. Each is assigned a bit
    in a per-product bitmask, and ANDing a pair's masks gives the large baskets it shares. A pair found in no regular
    basket must share two large ones, so only their intersections are expanded, and every pair in those qualifies.
    """
    valid_sales = filter_valid(parse_sale_lines(lines)).where(
        "quantity > 0 AND sale_no != '' AND product != ''"
    )
    items = materialize(
        valid_sales.selectExpr("sale_no AS basket", "product").distinct()
    )
    basket_sizes = materialize(items.groupBy("basket").count())
    large_baskets = (
        basket_sizes.where(F.col("count") > tile)
        .orderBy(F.desc("count"), "basket")
        .limit(_MASK_BITS)
    )
    large_basket_ids = [row.basket for row in large_baskets.collect()]

    mask_position = F.array_position(
        F.lit(large_basket_ids).cast("array<string>"), F.col("basket")
    ).cast("int")
    basket_bit = F.when(
        mask_position > 0,
        F.call_function("shiftleft", F.lit(1).cast("bigint"), mask_position - 1),
    ).otherwise(0)
    products = items.groupBy("product").agg(
        F.count("*").alias("sales"), F.bit_or(basket_bit).alias("giants")
    )

    candidate_pairs = _generate_basket_pairs(
        items.where(mask_position == 0), basket_sizes, tile
    ).withColumn("ordinary", F.lit(1))
    if len(large_basket_ids) >= 2:
        intersections = _intersect_large_baskets(products, len(large_basket_ids))
        intersection_pairs = _generate_basket_pairs(
            intersections, intersections.groupBy("basket").count(), tile
        )
        candidate_pairs = candidate_pairs.unionByName(
            intersection_pairs.withColumn("ordinary", F.lit(0))
        )

    pairs = candidate_pairs.groupBy("product_a", "product_b").agg(
        F.sum("ordinary").alias("ordinary")
    )
    pairs = pairs.where(F.col("ordinary") + len(large_basket_ids) >= 2)
    for suffix in "ab":
        product_stats = products.toDF(
            *(f"{name}_{suffix}" for name in products.columns)
        )
        pairs = join_summary(pairs, product_stats, [f"product_{suffix}"])
    lift = f"together * {basket_sizes.count()}D / (double(sales_a) * sales_b) AS lift"
    return (
        pairs.withColumn(
            "together", F.expr("ordinary + bit_count(giants_a & giants_b)")
        )
        .where("together >= 2")
        .selectExpr("product_a", "product_b", "together", "sales_a", "sales_b", lift)
    )
