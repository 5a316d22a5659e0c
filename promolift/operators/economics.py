"""Member lifetime value and reward budget, based on the finance team's assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from promolift.functions.clock import DAYS_PER_MONTH
from promolift.functions.numeric import is_finite
from promolift.operators.updates import get_latest_records
from promolift.schemas import BASELINE_COLUMN


def get_latest_valid_estimates(economics: DataFrame) -> DataFrame:
    """Return each person's latest estimate if it is valid, with no fallback to older estimates."""
    months = col("remaining_months")
    has_valid_rates = col("margin").between(0, 1) & col("lasting_share").between(0, 1)
    latest = get_latest_records(
        economics.filter("person IS NOT NULL"), ["person"], "estimate_id"
    )
    return latest.filter(has_valid_rates & is_finite(months) & (months >= 0)).drop(
        "estimate_id"
    )


def lifetime_values(baselines: DataFrame, economics: DataFrame) -> DataFrame:
    """Compute the undiscounted margin on future baseline spend for each member with a valid estimate."""
    estimates = get_latest_valid_estimates(economics)
    monthly_spend = DAYS_PER_MONTH * greatest(BASELINE_COLUMN, lit(0.0))
    lifetime_value = col("margin") * monthly_spend * col("remaining_months")
    joined = baselines.join(estimates, "person")
    return joined.select(
        *estimates.columns,
        monthly_spend.alias("monthly_spend"),
        lifetime_value.alias("lifetime_value")
    )


def total_pledged_budget(pledges: DataFrame) -> float:
    """Return the sum of all positive, finite pledge amounts."""
    amount = col("amount")
    return (
        pledges.filter(is_finite(amount) & (amount > 0)).agg(F.sum(amount)).first()[0]
        or 0.0
    )
