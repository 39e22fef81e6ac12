"""Chain-specific vocabularies, seasons, thresholds and weights in one frozen object.

Every operator takes a ``Config`` (default ``DEFAULT_CONFIG``) instead of hard-coding the
constants of one chain, so another chain or another year is a different config, not a
different program.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# English month names in calendar order; month_num is the 1-based position.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


@dataclass(frozen=True)
class Config:
    # Base year of the analyses and the forecast.
    base_year: int = 2030

    # Item tagging: a modifier's name starts with one of these prefixes (case-sensitive);
    # a food topping contains the marker and sells at revenue 0.
    modifier_prefixes: tuple[str, ...] = ("ADD ", "REPLACE ", "DECAFE")
    topping_marker: str = "COMBO"

    # Menu categories and service channels as printed in the exports.
    beverage_category: str = "BEVERAGES"
    food_category: str = "FOOD"
    takeaway_channel: str = "TAKE AWAY"
    table_channel: str = "TABLE"
    delivery_channel: str = "DELIVERY"

    # Cup sizes, smallest first.
    sizes: tuple[str, ...] = ("SMALL", "MEDIUM", "LARGE")

    # Seasons as month numbers.
    low_season: tuple[int, ...] = (5, 6)
    summer: tuple[int, ...] = (7, 8)
    q3: tuple[int, ...] = (7, 8, 9)
    q4: tuple[int, ...] = (10, 11, 12)

    # Recommendation thresholds.
    cross_sell_high_gap: float = 15.0
    modifier_high_gap: float = 20.0
    top_modifiers: int = 15
    kill_quantile: float = 0.25
    bundle_beverages: int = 10
    bundle_foods: int = 10
    bundle_food_min_qty: float = 1000.0
    bundle_foods_paired: int = 3
    bundle_discount_pct: float = 8.0
    bundle_actions: int = 5
    branch_top_products: int = 5
    delivery_active_pct: float = 1.0
    channel_high_revenue: float = 30_000_000.0
    channel_actions: int = 10
    size_upgrade_rate: float = 0.1
    missing_large_price_factor: float = 1.2
    size_actions: int = 5
    resilience_branches: int = 5
    resilience_min: float = 60.0

    # Playbook rules: how far below the chain mean a branch must be.
    playbook_food_gap: float = 5.0
    playbook_food_high_gap: float = 15.0
    playbook_mod_gap: float = 10.0
    playbook_mod_high_gap: float = 20.0
    playbook_delivery_max: float = 1.0
    playbook_delivery_mean_min: float = 2.0
    playbook_margin_gap: float = 3.0

    # Forecast.
    forecast_min_months: int = 6
    forecast_alpha: float = 10.0
    forecast_months: int = 6
    decline_ratio: float = 0.85

    # Clustering.
    clusters: int = 4
    cluster_restarts: int = 10
    cluster_seed: int = 42
    elbow_ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7)

    # Menu scores: weights of the volume, margin, profit and breadth scores.
    power_weights: tuple[float, float, float, float] = (0.25, 0.25, 0.30, 0.20)
    menu_histogram_bins: int = 30
    # Menus whose categories hold more rows than one task can sort: medians and ranks are then found over all tasks.
    large_menu: bool = False

    # Closed branches left out of the scorecard.
    exclude_branches: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_CONFIG = Config()
