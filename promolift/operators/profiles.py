"""Clean raw member profiles and impute missing demographic features."""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    nullif,
    rint,
    sort_array,
    struct,
    when,
)

from promolift.functions.clock import date_from_digits, months_since
from promolift.functions.numeric import nan_to_null
from promolift.operators.neighbours import (
    FEATURE_BITS,
    NUM_NEIGHBOURS,
    has_missing_feature,
    find_nearest_donors,
    point_key,
)
from promolift.operators.skew import salted_lookup_join
from promolift.schemas import PROFILE_SCHEMA, UNKNOWN_AGE, UNKNOWN_GENDER

# Any other value, including "O", is treated as missing and overwritten by imputation.
GENDER_CODES = MappingProxyType({"F": 0.0, "M": 1.0})


def replace_sentinels_with_null(profiles: DataFrame) -> DataFrame:
    """Replace the sentinel values for missing gender, age and income with null."""
    return profiles.withColumns(
        {
            "gender": nullif("gender", lit(UNKNOWN_GENDER)),
            "age": nullif("age", lit(UNKNOWN_AGE)),
            "income": nan_to_null(col("income")),
        }
    )


def missing_rates(profiles: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values in each profile column, including sentinels."""
    null_counts = (
        count_if(col(name).isNull()).alias(name) for name in PROFILE_SCHEMA.names
    )
    return (
        replace_sentinels_with_null(profiles)
        .agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", PROFILE_SCHEMA.names, "column_name", "missing")
        .selectExpr(
            "column_name",
            "row_count",
            "missing",
            "try_divide(100 * missing, row_count) AS missing_pct",
        )
    )


def profile_features(
    profiles: DataFrame, as_of: date, gender_codes: Mapping[str, float] = GENDER_CODES
) -> DataFrame:
    """Derive numeric gender, age, income and tenure at ``as_of``, without imputation. Other columns are kept."""
    gender_cases = (
        when(col("gender") == label, float(code))
        for label, code in gender_codes.items()
    )
    return (
        replace_sentinels_with_null(profiles)
        .withColumns(
            {
                "gender": coalesce(*gender_cases),
                "age": col("age").cast("double"),
                "joined_on": date_from_digits(col("became_member_on")),
            }
        )
        .withColumn("months_since_join", months_since(col("joined_on"), as_of))
        .drop("became_member_on")
    )


def valid_profile_features(
    profiles: DataFrame, as_of: date, gender_codes: Mapping[str, float] = GENDER_CODES
) -> DataFrame:
    """Return features for the profiles that pass validation, meaning those with a valid join date."""
    return (
        profile_features(profiles, as_of, gender_codes)
        .filter("joined_on IS NOT NULL")
        .drop("joined_on")
    )


def rejected_profiles(profiles: DataFrame) -> DataFrame:
    """Return the raw profiles with a missing or invalid join date, each with its rejection ``reason``."""
    join_date = col("became_member_on")
    reason = when(join_date.isNull(), "missing date").otherwise("impossible date")
    return profiles.filter(date_from_digits(join_date).isNull()).withColumn(
        "reason", reason
    )


def _imputed_value(feature: Column, mean: Column) -> Column:
    """Return the donor mean as the imputed value, rounding half to even for gender."""
    return when(feature == "gender", rint(mean)).otherwise(mean)


def impute_missing_features(
    features: DataFrame,
    donors: DataFrame | None = None,
    k: int = NUM_NEIGHBOURS,
    slack: float = 1.0,
) -> DataFrame:
    """Impute each missing value in the output of ``valid_profile_features`` with the mean of its k nearest donors.

    ``donors`` defaults to ``features``. Values with no donor stay null.
    """
    neighbours = find_nearest_donors(
        features, features if donors is None else donors, k, slack
    )
    means = {
        name: avg(when(col("feature") == name, col("donor_value")))
        for name in FEATURE_BITS
    }
    fill_values = neighbours.groupBy("point_key").agg(
        struct(
            *(
                _imputed_value(lit(name), mean).alias(name)
                for name, mean in means.items()
            )
        ).alias("fill")
    )
    incomplete = features.filter(has_missing_feature()).select("*", point_key())
    imputed = salted_lookup_join(
        incomplete, fill_values, "point_key", spread_by="id"
    ).withColumns({name: coalesce(name, f"fill.{name}") for name in FEATURE_BITS})
    return features.filter(~has_missing_feature()).unionByName(
        imputed.select(features.columns)
    )


def clean_profiles(profiles: DataFrame, as_of: date) -> DataFrame:
    """Return imputed numeric demographics for every member with a valid join date."""
    return impute_missing_features(
        valid_profile_features(profiles.select(PROFILE_SCHEMA.names), as_of)
    )


def clean_non_member_profiles(
    non_members: DataFrame, profiles: DataFrame, as_of: date
) -> DataFrame:
    """Clean non-member profiles using only members as donors, so each is imputed independently of the others."""
    return impute_missing_features(
        valid_profile_features(non_members, as_of),
        valid_profile_features(profiles, as_of),
    )


def get_imputation_donors(
    features: DataFrame, k: int = NUM_NEIGHBOURS, slack: float = 1.0
) -> DataFrame:
    """Return one row per missing cell and donor that ``impute_missing_features`` uses for it."""
    incomplete = features.filter(has_missing_feature()).select("id", point_key())
    neighbours = find_nearest_donors(features, features, k, slack)
    return salted_lookup_join(
        incomplete, neighbours, "point_key", spread_by="id", how="inner"
    ).drop("point_key")


def summarize_imputed_cells(
    features: DataFrame, k: int = NUM_NEIGHBOURS, slack: float = 1.0
) -> DataFrame:
    """Return one row per imputed cell, with its value, donor ids and maximum donor distance."""
    imputed_cells = (
        find_nearest_donors(features, features, k, slack)
        .groupBy("point_key", "feature")
        .agg(
            sort_array(collect_list("donor_id")).alias("donor_ids"),
            _imputed_value(col("feature"), avg("donor_value")).alias("filled_value"),
            F.max("distance").alias("max_distance"),
        )
    )
    incomplete = features.filter(has_missing_feature()).select("id", point_key())
    return salted_lookup_join(
        incomplete, imputed_cells, "point_key", spread_by="id", how="inner"
    ).drop("point_key")
