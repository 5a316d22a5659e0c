"""Input table schemas, and the labels and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Event types, compared by exact string match.
TRANSACTION = "transaction"
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)

# Placeholder offer id used in reports when no offer influenced a purchase.
NO_OFFER = "0"

# Sentinel values for profile fields that the member did not provide.
UNKNOWN_AGE = 118
UNKNOWN_GENDER = "None"

# Default vocabulary of channels and offer types that the models encode as indicator features.
CHANNELS = ("email", "mobile", "social", "web")
OFFER_TYPES = ("bogo", "discount", "informational")

BASELINE_COLUMN = "no_influence_avg_daily_spend"
MEASURE_COLUMNS = ("offer_daily_spend", BASELINE_COLUMN, "lift")
RUN_KEY = ("person", "run")
RECEIPT_KEY = ("person", "offer", "received_hour")
DEMOGRAPHIC_COLUMNS = ("gender", "age", "income", "months_since_join")
OFFER_TERMS = ("reward", "difficulty", "duration")
MEMBER_FEATURES = (BASELINE_COLUMN, *DEMOGRAPHIC_COLUMNS)
OFFER_FEATURES = (*OFFER_TERMS, *CHANNELS, *OFFER_TYPES)
ALL_FEATURES = (*MEMBER_FEATURES, *OFFER_FEATURES)


def _build_schema(base: StructType | None = None, **columns) -> StructType:
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


PORTFOLIO_SCHEMA = _build_schema(
    id=StringType(),
    offer_type=StringType(),
    difficulty=IntegerType(),
    reward=IntegerType(),
    duration=DoubleType(),
    channels=ArrayType(StringType()),
)
PROFILE_SCHEMA = _build_schema(
    id=StringType(),
    gender=StringType(),
    age=IntegerType(),
    income=DoubleType(),
    became_member_on=IntegerType(),
)
EVENT_SCHEMA = _build_schema(
    person=StringType(),
    event=StringType(),
    time=LongType(),
    value=MapType(StringType(), StringType()),
)

FEED_SCHEMAS = {
    "portfolio": PORTFOLIO_SCHEMA,
    "profile": PROFILE_SCHEMA,
    "transcript": EVENT_SCHEMA,
}

TABLE_SCHEMAS = {
    "portfolio": PORTFOLIO_SCHEMA,
    "draft_offers": PORTFOLIO_SCHEMA,
    "member_profiles": PROFILE_SCHEMA,
    "profile_updates": _build_schema(PROFILE_SCHEMA, revision=IntegerType()),
    "prospects": _build_schema(PROFILE_SCHEMA, stated_daily_spend=DoubleType()),
    "transcript": _build_schema(EVENT_SCHEMA, event_id=LongType()),
    "transcript_updates": _build_schema(
        EVENT_SCHEMA, event_id=LongType(), batch_no=IntegerType()
    ),
    "feed_lines": _build_schema(
        line_id=LongType(),
        feed=StringType(),
        file_name=StringType(),
        line_text=StringType(),
    ),
    "past_forecasts": _build_schema(
        forecast_id=LongType(),
        model_name=StringType(),
        person=StringType(),
        offer=StringType(),
        probability=DoubleType(),
        predicted_lift=DoubleType(),
    ),
    "member_economics": _build_schema(
        estimate_id=LongType(),
        person=StringType(),
        margin=DoubleType(),
        lasting_share=DoubleType(),
        remaining_months=DoubleType(),
    ),
    "reward_budgets": _build_schema(pledge_id=LongType(), amount=DoubleType()),
}
