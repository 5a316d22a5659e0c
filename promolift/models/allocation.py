"""Allocate at most one offer and difficulty per member to maximise expected value within a reward budget.

An offer increases spend only if the member views it, and incurs its reward cost if they complete it.
Terms outside the historical range are excluded because the models have no data for them. The values
are for ranking options only: lift is observational, not randomised, so they are not causal estimates.

Allocation is a multiple-choice knapsack problem. Each member's non-dominated options form an efficient
frontier with increasing marginal cost per unit of value, and steps are funded greedily across members,
lowest ratio first. This is optimal except for the step that exhausts the budget (Sinha and Zoltners, 1979).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from promolift.functions.clock import DAYS_PER_MONTH
from promolift.functions.numeric import is_finite
from promolift.operators.skew import with_running_sums, with_slice
from promolift.sources.scratch import materialize

_OPTION_COLUMNS = ("offer", "is_draft", "difficulty")
_COST, _VALUE = "reward_cost", "value"
_MONETARY_COLUMNS = ("extra_spend", _COST, "profit", "lifetime_gain")


def with_expected_value(estimates: DataFrame) -> DataFrame:
    """Drop extrapolated response estimates and add monetary columns. ``value`` is profit plus lifetime gain.

    ``estimates`` must include each member's monthly_spend, margin, lasting_share and remaining_months.
    """
    baseline_spend = col("duration") * col("monthly_spend") / DAYS_PER_MONTH
    extra_spend = col("view_chance") * (col("expected_lift") - 1) * baseline_spend
    gain = col("margin") * extra_spend
    cost = col("completion_chance") * col("reward")
    lifetime_gain = gain * col("lasting_share") * col("remaining_months")
    amounts = dict(
        zip(_MONETARY_COLUMNS, (extra_spend, cost, gain - cost, lifetime_gain))
    )
    return estimates.filter("NOT extrapolated").withColumns(
        amounts | {_VALUE: gain - cost + lifetime_gain}
    )


def allocate_offers(
    people: DataFrame, valued_options: DataFrame, budget: float | None = None
) -> DataFrame:
    """Return one row per person with the option chosen from ``with_expected_value``, or a null offer if none is.

    The total expected reward cost is at most ``budget``. Zero-cost options are always eligible.
    """
    steps = _build_efficient_frontiers(valued_options)
    if budget is not None:
        sliced_steps = with_slice(materialize(steps, "offer-ladders"), "price")
        steps = with_running_sums(
            sliced_steps,
            [],
            ["slice"],
            ["price", "person", "step"],
            {"spent": col("step_cost")},
        )
        steps = steps.filter(col("spent") <= max(budget, 0))
    chosen = (
        steps.groupBy("person")
        .agg(max_by("option", "step").alias("option"))
        .select("person", "option.*")
    )
    allocated = people.select("person").join(chosen, "person", "left")
    return allocated.select("person", *_OPTION_COLUMNS, *_MONETARY_COLUMNS).fillna(
        0.0, list(_MONETARY_COLUMNS)
    )


def _marginal_cost_ratio(lower: Column, upper: Column) -> Column:
    """Return the marginal cost per unit of value. A null ``lower`` means no offer, with zero cost and value."""
    return (upper[_COST] - zeroifnull(lower[_COST])) / (
        upper[_VALUE] - zeroifnull(lower[_VALUE])
    )


def _build_efficient_frontiers(valued_options: DataFrame) -> DataFrame:
    """Return each member's options on the upper convex hull of value over cost, with each step's cost and marginal ratio."""
    cost_window = Window.partitionBy("person").orderBy(
        _COST, desc(_VALUE), *_OPTION_COLUMNS
    )
    # A filter on the value alone would be pushed down, re-evaluating the model predictions for every reference to it.
    value = when(is_finite(col(_VALUE)), col(_VALUE))
    best_cheaper_value = F.max(value).over(
        cost_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    options = col("options")

    def is_on_hull(option: Column, index: Column) -> Column:
        lower_ratios = transform(
            sequence(lit(-1), index - 1),
            lambda i: _marginal_cost_ratio(get(options, i), option),
        )
        upper_ratios = transform(
            F.slice(options, index + 2, size(options)),
            lambda other: _marginal_cost_ratio(option, other),
        )
        return coalesce(array_max(lower_ratios) <= array_min(upper_ratios), lit(True))

    option = col("option")
    previous = get("ladder", col("step") - 1)
    return (
        valued_options.withColumn("best_cheaper", best_cheaper_value)
        .filter(value > greatest("best_cheaper", lit(0.0)))
        .groupBy("person")
        .agg(
            sort_array(
                collect_list(struct(_VALUE, *_MONETARY_COLUMNS, *_OPTION_COLUMNS))
            ).alias("options")
        )
        .select("person", F.filter(options, is_on_hull).alias("ladder"))
        .select("*", posexplode("ladder").alias("step", "option"))
        .withColumns(
            {
                "price": _marginal_cost_ratio(previous, option),
                "step_cost": option[_COST] - zeroifnull(previous[_COST]),
            }
        )
        .drop("ladder")
    )
