"""Rule-based business insights and their classification.

Each rule is a guarded one-row DataFrame; the union of those that fire is then
classified from the text alone, so any other message source (notes, alerts) can
go through ``classify_insights`` too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.columns import col_, fmt1
from salesengine.schema import WEEKDAY_NAMES

# Markers that set an insight's priority, as the dashboard shows them.
WARNING = "⚠️"  # warning sign
ROCKET = "\U0001f680"  # rocket
BULB = "\U0001f4a1"  # light bulb
CHART = "\U0001f4ca"  # bar chart
SEARCH = "\U0001f50d"  # magnifying glass


def insight_priority(text: str | Column) -> tuple[Column, Column]:
    """(priority, action_required) from the marker; first match wins."""
    t = col_(text)
    priority = (
        F.when(t.contains(WARNING), "high")
        .when(t.contains(ROCKET), "low")
        .when(t.contains(BULB) | t.contains(CHART), "medium")
        .otherwise("medium")
    )
    action = (
        F.when(t.contains(WARNING), True)
        .when(t.contains(ROCKET), False)
        .when(t.contains(BULB) | t.contains(CHART), True)
        .otherwise(False)
    )
    return priority, action


def insight_type(text: str | Column) -> Column:
    """Type from keywords in the lower-cased text; first match wins."""
    t = F.lower(col_(text))
    return (
        F.when(t.contains("revenue"), "revenue")
        .when(t.contains("customer"), "customer")
        .when(t.contains("product") | t.contains("inventory"), "product")
        .when(t.contains("staff") | t.contains("day"), "operational")
        .otherwise("general")
    )


def classify_insights(messages: DataFrame, text: str = "message") -> DataFrame:
    """Add ``insight_type``, ``priority`` and ``action_required``."""
    priority, action = insight_priority(text)
    return messages.withColumns(
        {"insight_type": insight_type(text), "priority": priority, "action_required": action}
    )


def _rule(frame: DataFrame, order: int, fires: Column, message: Column) -> DataFrame:
    return frame.where(fires).select(F.lit(order).alias("rank"), message.alias("message"))


def insight_messages(
    growth: DataFrame,
    at_risk: DataFrame,
    performers: DataFrame,
    peaks: DataFrame,
    anomaly_count: DataFrame,
) -> DataFrame:
    """Messages of the rules that fire, in rule order.

    ``growth``: one row with ``revenue_growth_30d``; ``at_risk``: one row of
    ``at_risk_share``; ``performers``: one row with ``products``; ``peaks``: one
    row with ``peak_day``; ``anomaly_count``: one row with ``anomalies``.
    """
    g = F.col("revenue_growth_30d")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    parts = [
        _rule(growth, 1, g < 0, F.concat(
            F.lit(f"{WARNING} Revenue is "), fmt1(F.abs(g)),
            F.lit("% lower than in the 30 days before. A limited offer could bring buyers back."))),
        _rule(growth, 2, g > 20, F.concat(
            F.lit(f"{ROCKET} Revenue is "), fmt1(g), F.lit("% higher than in the 30 days before."))),
        _rule(at_risk, 3, F.col("alert"), F.concat(
            F.lit(f"{WARNING} "), F.col("at_risk_customers").cast("string"), F.lit(" customers ("),
            fmt1("at_risk_pct"), F.lit("%) have stopped coming. Write to them before they are gone for good."))),
        _rule(performers, 4, F.lit(True), F.concat(
            F.lit(f"{BULB} These products earn the most, so never run out of them: "), F.col("products"))),
        _rule(peaks, 5, F.col("peak_day").isNotNull(), F.concat(
            F.lit(f"{CHART} The average sale is largest on "), F.element_at(names, F.col("peak_day") + 1),
            F.lit("s. Have enough staff in the shop."))),
        _rule(anomaly_count, 6, F.col("anomalies") > 0, F.concat(
            F.lit(f"{SEARCH} Sales were far from normal on "), F.col("anomalies").cast("string"), F.lit(" dates. Find out why."))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return classify_insights(out)
