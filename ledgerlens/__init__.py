"""ledgerlens: revenue analytics for multi-branch retail and food-service chains, on Spark.

The package turns paginated point-of-sale report exports into clean tables, measures
cross-sell, add-on, size, bundle, channel and seasonal opportunities, scores the menu,
forecasts sales and segments branches with MLlib, and merges the findings into one
prioritised action table.  Every operator takes and returns Spark DataFrames.
"""

from ledgerlens.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
