"""Portfolio risk per desk by historical simulation: reprice open positions under past market returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, join_aggregates, task_count
from strikeline.config import TradeConfig
from strikeline.operators.pricing import price_options, with_standard_terms

POSITION_COLUMNS = (
    "desk_id",
    "symbol",
    "spot",
    "strike",
    "sigma",
    "option_type",
    "premium",
    "required_qty",
)
# Target positions per salt bucket (``lane``). Returns are replicated per bucket to avoid skew on widely held symbols.
_POSITIONS_PER_LANE = 20


def value_at_risk(
    positions: DataFrame,
    returns: DataFrame,
    config: TradeConfig = TradeConfig(),
    tail_percent: int = 1,
) -> DataFrame:
    """Compute tail risk per desk from one position per desk and symbol and each symbol's ``forward_return`` by ``ts``.

    A desk has one scenario per timestamp at which any of its symbols has a return; its other positions have zero P&L.
    The tail is the worst ``tail_percent`` percent of scenarios, rounded up. ``value_at_risk`` is the smallest tail
    loss and ``expected_shortfall`` is the mean. ``standalone_shortfall`` sums each position's own expected shortfall,
    so the difference is the diversification benefit.

    Fees are excluded. Each window partition has one row per timestamp, so the calendar bounds its size.
    """
    positions = checkpoint(positions.select(*POSITION_COLUMNS))
    salt_counts = positions.groupBy("symbol").agg(
        F.ceil(F.count("*") / _POSITIONS_PER_LANE).alias("n_lanes")
    )
    positions = join_aggregates(positions, salt_counts, ["symbol"]).withColumn(
        "lane", F.pmod(F.xxhash64("desk_id"), "n_lanes")
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)).alias("lane")
    returns = checkpoint(
        join_aggregates(returns, salt_counts, ["symbol"]).select(
            "symbol", "ts", "forward_return", salt
        )
    )
    n_tasks = task_count(
        returns.sparkSession,
        returns.count() * _POSITIONS_PER_LANE,
        100_000,
        5_000_000,
        tasks_per_core=2,
    )

    def compute_losses(holdings: DataFrame) -> DataFrame:
        holdings, shocks = (
            df.repartition(n_tasks, "symbol", "lane") for df in (holdings, returns)
        )
        shocked = holdings.join(shocks, ["symbol", "lane"]).withColumnRenamed(
            "premium", "paid"
        )
        shocked = shocked.withColumn("spot", F.col("spot") * F.exp("forward_return"))
        repriced = price_options(
            with_standard_terms(shocked, config), config.premium_floor
        )
        return repriced.withColumn(
            "loss",
            F.col("required_qty") * (F.col("paid") - F.coalesce("premium", "paid")),
        )

    loss = F.col("loss")
    rank = F.col("rank")
    n_tail = F.col("n_tail")
    scenarios = _rank_worst_first(
        compute_losses(positions)
        .groupBy("desk_id", "ts")
        .agg(F.sum(loss).alias("loss")),
        "desk_id",
    )
    desk_tails = scenarios.withColumn(
        "n_tail", F.ceil(F.col("n_ranked") * tail_percent / 100)
    ).where(rank <= n_tail)
    desk_risk = desk_tails.groupBy(
        "desk_id", F.col("n_ranked").alias("n_scenarios"), n_tail
    ).agg(
        F.max(loss).alias("worst_loss"),
        F.min(loss).alias("value_at_risk"),
        F.avg(loss).alias("expected_shortfall"),
    )
    desk_risk = checkpoint(desk_risk)

    enriched = positions.join(
        desk_risk.select("desk_id", "n_scenarios", "n_tail"), "desk_id"
    )
    # Scenarios with no return for a position have zero P&L, so they rank between its losses and its gains.
    rank_offset = F.when(loss < 0, F.col("n_scenarios") - F.col("n_ranked")).otherwise(
        0
    )
    position_tails = _rank_worst_first(
        compute_losses(enriched), "symbol", "lane", "desk_id"
    ).where(rank + rank_offset <= n_tail)
    standalone = position_tails.groupBy("desk_id").agg(
        F.sum(loss / n_tail).alias("standalone_shortfall")
    )
    totals = positions.groupBy("desk_id").agg(
        F.count("*").alias("n_positions"),
        F.sum(F.col("required_qty") * F.col("premium")).alias("capital"),
    )
    report = (
        totals.join(desk_risk, "desk_id")
        .join(standalone, "desk_id", "left")
        .fillna(0.0, ["standalone_shortfall"])
    )
    measures = (
        "worst_loss",
        "value_at_risk",
        "expected_shortfall",
        "standalone_shortfall",
    )
    return report.select("desk_id", "n_positions", "n_scenarios", "capital", *measures)


def _rank_worst_first(df: DataFrame, *keys: str) -> DataFrame:
    loss_window = Window.partitionBy(*keys).orderBy(F.desc("loss"))
    full_window = loss_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rank": F.row_number().over(loss_window),
            "n_ranked": F.count("*").over(full_window),
        }
    )
