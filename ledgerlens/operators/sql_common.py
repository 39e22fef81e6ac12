"""SQL fragments shared by the per-query cross-check statements.

Each query module keeps a cross-check statement beside its DataFrame code.  The statements
run on DuckDB over the same Parquet tables, registered as views under their table names,
and the tests compare both engines.
"""

# Product rows with modifier and topping flags, as tag_items computes them.
ITEMS_CTE = """items AS (
  SELECT branch, service_type, category, division, product, qty, revenue, cost, profit,
         (starts_with(product, 'ADD ') OR starts_with(product, 'REPLACE ')
          OR starts_with(product, 'DECAFE')) AS is_modifier,
         coalesce(contains(product, 'COMBO') AND category = 'FOOD' AND revenue = 0, false)
           AS is_topping
  FROM product_profitability WHERE row_type = 'product')"""

# Region of each canonical branch: the smallest non-null region among its alias rows.
REGIONS_CTE = """regions AS (
  SELECT branch, min(region) AS region FROM branch_aliases GROUP BY branch)"""


def r1_sql(expr: str) -> str:
    """One-decimal rounding, half to even."""
    return f"(round_even(({expr}) * 10, 0) / 10)"
