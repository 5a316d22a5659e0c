"""Revenue attribution reports, computed from attributed purchase hours rather than individual purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, count_distinct, explode, try_divide

from promolift.functions.clock import hour_to_day
from promolift.operators.attribution import offer_or_default


def _aggregate_revenue(purchase_hours: DataFrame, *group_cols) -> DataFrame:
    return purchase_hours.groupBy(*group_cols).agg(
        F.sum("purchases").alias("purchases"),
        count_distinct("person").alias("buyers"),
        F.sum("spend").alias("revenue"),
    )


def _cast_revenue_to_double(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", col("revenue").cast("double"))


def daily_revenue(purchase_hours: DataFrame) -> DataFrame:
    """Compute purchases, buyers, revenue, daily revenue share and cumulative revenue per day and credited offer."""
    day_total = F.sum("revenue").over(Window.partitionBy("day")).cast("double")
    day_share = try_divide(col("revenue").cast("double"), day_total)
    cumulative_revenue = (
        F.sum("revenue").over(Window.partitionBy("offer").orderBy("day")).cast("double")
    )
    daily_totals = _aggregate_revenue(
        purchase_hours, hour_to_day(col("hour")).alias("day"), offer_or_default()
    )
    return _cast_revenue_to_double(
        daily_totals.withColumns(
            {"day_share": day_share, "revenue_to_date": cumulative_revenue}
        )
    )


def contested_revenue(purchase_hours: DataFrame) -> DataFrame:
    """Aggregate the revenue each offer covered that was credited to an overlapping offer with a smaller id."""
    uncredited = purchase_hours.withColumn(
        "other_offer", explode(array_remove("covering", col("offer")))
    )
    return _cast_revenue_to_double(
        _aggregate_revenue(
            uncredited, col("offer").alias("credited_offer"), "other_offer"
        )
    )


def attribution_shift(purchase_hours: DataFrame) -> DataFrame:
    """Cross-tabulate revenue by averaged attribution (``averaged_offer``) and per-receipt attribution (``receipt_offer``)."""
    attributions = purchase_hours.withColumnRenamed("offer", "averaged_offer")
    return _cast_revenue_to_double(
        _aggregate_revenue(
            attributions,
            offer_or_default("averaged_offer"),
            offer_or_default("receipt_offer"),
        )
    )
