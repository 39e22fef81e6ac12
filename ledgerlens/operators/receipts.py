"""What single receipts tell: demand by hour, seasonal items and what sells together.

A receipt holds its lines in one array, so most figures need no join of lines back to their
receipt.  Only lines with a product and a positive quantity count towards what sells together;
refunds and lines keyed in by hand don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, Config
from ledgerlens.functions.exprs import dbl, ratio
from ledgerlens.functions.items import is_modifier
from ledgerlens.operators.bundles import BUNDLE_PRICING_CTE

MONEY = "decimal(30,4)"


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def hourly_demand(receipts: DataFrame) -> DataFrame:
    """Receipts and revenue per branch, weekday (1 = Monday) and hour, for planning staff and fresh stock.

    ``open_days`` counts the dates on which the branch sold anything on that weekday.  Void
    receipts, those without lines, never count.
    """
    total = F.aggregate("items", F.lit(0).cast(MONEY), lambda sum_, line: (sum_ + _money(line["revenue"])).cast(MONEY))
    per = (receipts.filter(F.size("items") > 0)
           .groupBy("branch", F.to_date("sold_at").alias("day"), F.hour("sold_at").alias("hour"))
           .agg(F.count(F.lit(1)).alias("receipts"), F.sum(total).alias("revenue")))
    # Each day has one first hour, so counting first hours counts days.
    opens = F.col("hour") == F.min("hour").over(Window.partitionBy("branch", "day"))
    hours = (per.withColumn("opens", opens).groupBy("branch", (F.weekday("day") + 1).alias("weekday"), "hour")
             .agg(F.sum("receipts").alias("receipts"), F.sum("revenue").cast(MONEY).alias("revenue"),
                  F.count_if("opens").alias("opens")))
    days = F.sum("opens").over(Window.partitionBy("branch", "weekday"))
    return (hours.withColumn("open_days", days)
            .select("branch", "weekday", "hour", "receipts", "revenue", "open_days",
                    (dbl("receipts") / F.col("open_days")).alias("receipts_per_day")))


def item_seasonality(receipts: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Units and revenue of every product in each month of the base year, beside its mean month (index 100)."""
    start = [F.to_timestamp_ntz(F.lit(f"{year}-01-01 00:00:00")) for year in (cfg.base_year, cfg.base_year + 1)]
    lines = (receipts.filter((F.col("sold_at") >= start[0]) & (F.col("sold_at") < start[1]))
             .select(F.month("sold_at").alias("month_num"), F.inline("items")).filter("product IS NOT NULL"))
    per = lines.groupBy("product", "month_num").agg(_money(F.sum("qty")).alias("qty"), _money(F.sum("revenue")).alias("revenue"))
    year = per.groupBy("product").agg(
        dbl(F.sum("qty")).alias("year_qty"),
        F.map_from_entries(F.collect_list(F.struct("month_num", F.struct("qty", "revenue")))).alias("months"))
    month = F.try_element_at("months", F.col("month_num"))
    index = F.when(F.col("year_qty") > 0, dbl("qty") / (F.col("year_qty") / 12) * 100)
    return (year.withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .select("product", "month_num", _money(month["qty"]).alias("qty"), _money(month["revenue"]).alias("revenue"), "year_qty")
            .select("product", "month_num", "qty", "revenue", index.alias("season_index")))


def bundle_uptake(receipts: DataFrame, bundles: DataFrame) -> DataFrame:
    """How often the drink and the food of each proposed bundle already sell together, per branch.

    ``bundles`` (beverage, food) holds the few proposed pairs, so it is sent to every task and each
    receipt answers for all pairs in one pass.  A branch that sold none of a pair has zeros.
    """
    def sold(name: str) -> Column:
        return F.exists("items", lambda line: F.coalesce((line["product"] == F.col(name)) & (line["qty"] > 0), F.lit(False)))

    per = (receipts.select("branch", "items").crossJoin(F.broadcast(bundles.select("beverage", "food")))
           .select("branch", "beverage", "food", sold("beverage").alias("b"), sold("food").alias("f"))
           .groupBy("branch", "beverage", "food")
           .agg(F.count_if("b").alias("beverage_receipts"), F.count_if("f").alias("food_receipts"),
                F.count_if(F.col("b") & F.col("f")).alias("both_receipts")))
    return per.withColumn("uptake_pct", ratio(dbl("both_receipts"), dbl("beverage_receipts")) * 100)


def _classified_lines(receipts: DataFrame, products: DataFrame, cfg: Config) -> DataFrame:
    """(receipt_id, branch, product, drink, food, modifier) per line; a receipt without lines keeps one empty row.

    The product report tells drinks from food by name.  A free topping is no food.
    """
    kinds = (products.filter((F.col("row_type") == "product") & F.col("category").isin(cfg.beverage_category, cfg.food_category))
             .groupBy("product").agg(F.bool_or(F.col("category") == cfg.beverage_category).alias("is_drink"),
                                     F.bool_or(F.col("category") == cfg.food_category).alias("is_food")))
    lines = (receipts.select("receipt_id", "branch", F.explode_outer("items").alias("line"))
             .select("receipt_id", "branch", "line.*")
             .withColumn("product", F.when(F.col("qty") > 0, F.col("product"))))
    yes = lambda c: F.coalesce(c, F.lit(False))
    modifier = yes(is_modifier(F.col("product"), cfg))
    topping = F.col("product").contains(cfg.topping_marker) & (F.coalesce("revenue", F.lit(0)) == 0)
    return lines.join(kinds, "product", "left").select(
        "receipt_id", "branch", "product", (yes(F.col("is_drink")) & ~modifier).alias("drink"),
        (yes(F.col("is_food")) & ~modifier & ~yes(topping)).alias("food"), modifier.alias("modifier"))


def offer_funnel(receipts: DataFrame, products: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per branch, how many receipts with a drink also took an add-on, a food item or both."""
    per = (_classified_lines(receipts, products, cfg).groupBy("receipt_id", "branch")
           .agg(*(F.bool_or(c).alias(c) for c in ("drink", "food", "modifier"))))
    d, f, m = F.col("drink"), F.col("food"), F.col("modifier")
    out = per.groupBy("branch").agg(
        F.count_if(d).alias("drink_receipts"), F.count_if(d & m).alias("with_modifier"),
        F.count_if(d & f).alias("with_food"), F.count_if(d & f & m).alias("with_both"))
    return out.withColumns({f"{c}_pct": ratio(dbl(f"with_{c}"), dbl("drink_receipts")) * 100
                            for c in ("modifier", "food", "both")})


def pairing_suggestions(receipts: DataFrame, products: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """For every branch and drink, the food that shares most receipts with it; ties to the first name.

    Each drink of a receipt is counted once with every food beside it and once alone, so one
    aggregation gives both the shared receipts and the drink's own.
    """
    per = (_classified_lines(receipts, products, cfg).filter("drink OR food").groupBy("receipt_id", "branch")
           .agg(F.collect_set(F.when(F.col("drink"), F.col("product"))).alias("drinks"),
                F.collect_set(F.when(F.col("food"), F.col("product"))).alias("foods")))
    alone = F.array(F.lit(None).cast("string"))
    pairs = (per.select("branch", "foods", F.explode("drinks").alias("beverage"))
             .select("branch", "beverage", F.explode(F.concat(alone, F.array_remove("foods", F.col("beverage")))).alias("food"))
             .groupBy("branch", "beverage", "food").agg(F.count(F.lit(1)).alias("shared_receipts")))
    drink = Window.partitionBy("branch", "beverage")
    own = F.max(F.when(F.col("food").isNull(), F.col("shared_receipts"))).over(drink)
    place = F.row_number().over(drink.orderBy(F.col("food").isNull(), F.desc("shared_receipts"), "food"))
    return (pairs.withColumn("beverage_receipts", own).withColumn("place", place)
            .filter("place = 1 AND food IS NOT NULL")
            .select("branch", "beverage", "food", "shared_receipts", "beverage_receipts",
                    (dbl("shared_receipts") / F.col("beverage_receipts") * 100).alias("share_pct")))


HOURLY_DEMAND_SQL = """WITH r AS (
  SELECT branch, isodow(sold_at)::INT AS weekday, hour(sold_at)::INT AS hour, sold_at::DATE AS day,
         list_sum(list_transform(items, lambda x: coalesce(x.revenue, 0))) AS revenue
  FROM receipts WHERE len(items) > 0),
d AS (SELECT branch, weekday, count(DISTINCT day) AS open_days FROM r GROUP BY branch, weekday)
SELECT branch, weekday, hour, count(*) AS receipts, sum(revenue) AS revenue, any_value(open_days) AS open_days,
       count(*)::DOUBLE / any_value(open_days) AS receipts_per_day
FROM r JOIN d USING (branch, weekday) GROUP BY branch, weekday, hour"""

ITEM_SEASONALITY_SQL = """WITH l AS (
  SELECT month(sold_at) AS m, unnest(items, recursive := true) FROM receipts WHERE year(sold_at) = 2030),
y AS (SELECT product, sum(qty)::DOUBLE AS year_qty FROM l WHERE product IS NOT NULL GROUP BY product),
g AS (SELECT product, m::INT AS month_num, year_qty FROM y, range(1, 13) t(m)),
s AS (SELECT g.product, month_num, any_value(year_qty) AS year_qty, coalesce(sum(qty), 0) AS qty, coalesce(sum(revenue), 0) AS revenue
      FROM g LEFT JOIN l ON g.product = l.product AND g.month_num = l.m GROUP BY g.product, month_num)
SELECT product, month_num, qty, revenue, CASE WHEN year_qty > 0 THEN qty::DOUBLE / (year_qty / 12) * 100 END AS season_index
FROM s"""

BUNDLE_UPTAKE_SQL = f"""WITH {BUNDLE_PRICING_CTE},
top AS (SELECT beverage, food FROM bundles ORDER BY bundle_margin DESC NULLS LAST, beverage, food LIMIT 5),
r AS (SELECT branch, list_transform(list_filter(items, lambda x: x.qty > 0), lambda x: x.product) AS sold FROM receipts)
SELECT branch, beverage, food, count(*) FILTER (list_contains(sold, beverage)) AS beverage_receipts,
       count(*) FILTER (list_contains(sold, food)) AS food_receipts,
       count(*) FILTER (list_contains(sold, beverage) AND list_contains(sold, food)) AS both_receipts,
       CASE WHEN beverage_receipts > 0 THEN both_receipts::DOUBLE / beverage_receipts * 100 END AS uptake_pct
FROM r, top GROUP BY branch, beverage, food"""

_LINES_CTE = """k AS (SELECT product, bool_or(category = 'BEVERAGES') AS is_drink, bool_or(category = 'FOOD') AS is_food
      FROM product_profitability WHERE row_type = 'product' GROUP BY product),
u AS (SELECT receipt_id, branch, unnest(items, recursive := true) FROM receipts),
l AS (SELECT receipt_id, branch, u.product, regexp_matches(u.product, '^(ADD |REPLACE |DECAFE)') AS modifier,
             coalesce(is_drink, false) AND NOT modifier AS drink,
             coalesce(is_food, false) AND NOT modifier
               AND NOT (contains(u.product, 'COMBO') AND coalesce(revenue, 0) = 0) AS food
      FROM u LEFT JOIN k ON u.product = k.product WHERE u.product IS NOT NULL AND qty > 0)"""

OFFER_FUNNEL_SQL = f"""WITH {_LINES_CTE},
r AS (SELECT receipt_id, bool_or(drink) AS d, bool_or(food) AS f, bool_or(modifier) AS m FROM l GROUP BY receipt_id)
SELECT branch, count(*) FILTER (d) AS drink_receipts, count(*) FILTER (d AND m) AS with_modifier,
       count(*) FILTER (d AND f) AS with_food, count(*) FILTER (d AND f AND m) AS with_both,
       CASE WHEN drink_receipts > 0 THEN with_modifier::DOUBLE / drink_receipts * 100 END AS modifier_pct,
       CASE WHEN drink_receipts > 0 THEN with_food::DOUBLE / drink_receipts * 100 END AS food_pct,
       CASE WHEN drink_receipts > 0 THEN with_both::DOUBLE / drink_receipts * 100 END AS both_pct
FROM receipts LEFT JOIN r USING (receipt_id) GROUP BY branch"""

PAIRING_SUGGESTIONS_SQL = f"""WITH {_LINES_CTE},
b AS (SELECT DISTINCT receipt_id, branch, product AS beverage FROM l WHERE drink),
f AS (SELECT DISTINCT receipt_id, product AS food FROM l WHERE food),
n AS (SELECT branch, beverage, count(*) AS beverage_receipts FROM b GROUP BY branch, beverage),
p AS (SELECT branch, beverage, food, count(*) AS shared_receipts FROM b JOIN f USING (receipt_id)
      WHERE beverage <> food GROUP BY branch, beverage, food)
SELECT branch, beverage, food, shared_receipts, beverage_receipts,
       shared_receipts::DOUBLE / beverage_receipts * 100 AS share_pct
FROM p JOIN n USING (branch, beverage)
QUALIFY row_number() OVER (PARTITION BY branch, beverage ORDER BY shared_receipts DESC, food) = 1"""
