"""Bronze, silver and gold layer transformations for raw card rows and transactions."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.ids import surrogate_key
from riskloom.functions.numbers import is_finite
from riskloom.functions.privacy import hmac_token
from riskloom.functions.reuse import built_once
from riskloom.functions.text import empty_as_null
from riskloom.functions.times import parse_instant, utc_date, utc_hour
from riskloom.operators.frames import with_missing_columns, with_column_evaluated_once
from riskloom.vocabulary import CARD_SOURCE

# The card extract's ``time`` column is an offset in seconds from this timestamp.
CARD_EPOCH = datetime(2013, 9, 1, tzinfo=UTC)

_MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())


@dataclass(frozen=True)
class AmountScale:
    """Fitted mean and standard deviation for ``normalised_amount``, reused to score new rows."""

    mean: float
    deviation: float

    @classmethod
    def of(cls, df: DataFrame) -> "AmountScale":
        """Fit the scale on the finite amounts in ``df``."""
        return cls(*_compute_amount_stats(df).first()[0])


def _compute_amount_stats(df: DataFrame) -> DataFrame:
    stddev = F.stddev_samp("amount")
    return df.filter(is_finite("amount")).agg(
        F.struct(
            F.coalesce(F.avg("amount"), F.lit(0.0)).alias("mean"),
            F.when(stddev > 0, stddev).otherwise(1.0).alias("deviation"),
        )
    )


def normalised_amount(scale: AmountScale | DataFrame) -> Column:
    """Return the z-score of ``amount``, using a fitted scale or a DataFrame's finite amounts.

    A zero or undefined sample standard deviation is treated as 1. A DataFrame's statistics are
    computed in a scalar subquery, which Spark prunes when the column is unused.
    """
    if isinstance(scale, AmountScale):
        return (F.col("amount") - scale.mean) / scale.deviation
    stats = _compute_amount_stats(scale).scalar()
    return (F.col("amount") - stats["mean"]) / stats["deviation"]


def lineage_columns(source: Column | str) -> dict[str, Column]:
    """Return the ingestion timestamp and source path columns."""
    return {"ingestion_timestamp": F.current_timestamp(), "source_file": F.lit(source)}


@built_once
def feature_vector(names: tuple[str, ...]) -> Column:
    """Assemble the named columns into an array of doubles, in model input order."""
    return F.array(*names).cast("array<double>")


def feature_names(gold: DataFrame) -> Column:
    """Return the names that scoring uses for the feature vector of either gold table."""
    names = (
        schemas.CARD_FEATURES if "v1" in gold.columns else schemas.TRANSACTION_FEATURES
    )
    return F.lit(
        [name.upper() if name in schemas.COMPONENTS else name for name in names]
    )


def feature_map(gold: DataFrame) -> Column:
    """Return either gold table's feature vector as a map keyed by scoring feature name."""
    return F.map_from_arrays(feature_names(gold), F.col("features"))


def card_bronze(raw: DataFrame, source: Column | str) -> DataFrame:
    """Add lineage and event time to card rows. Event time is null outside the years 1 to 9999."""
    lineage = {**lineage_columns(source), "dataset_source": F.lit(CARD_SOURCE)}
    return raw.withColumns({**_card_event_time(), **lineage})


@built_once
def _card_event_time() -> dict[str, Column]:
    epoch = int(CARD_EPOCH.timestamp())
    offset = F.col("time")
    in_range = (offset >= _MIN_EPOCH_SECONDS - epoch) & (
        offset < _MAX_EPOCH_SECONDS - epoch + 1
    )
    event_time = F.when(in_range, F.timestamp_seconds(F.floor(offset) + epoch))
    return {
        "transaction_date": utc_date(event_time),
        "transaction_timestamp": event_time,
    }


@built_once
def is_complete_card_row() -> Column:
    """Check that a bronze card row has an event time, a finite amount and finite components."""
    is_complete = F.isnotnull("transaction_timestamp")
    for name in ("amount", *schemas.COMPONENTS):
        is_complete &= is_finite(name)
    return is_complete


def card_silver(bronze: DataFrame, scale: AmountScale | None = None) -> DataFrame:
    """Keep complete card rows and add amount and hour features. Streaming requires ``scale``."""
    valid_df = bronze.filter(is_complete_card_row()).withColumnRenamed("class", "label")
    return valid_df.withColumns(
        {
            "normalised_amount": normalised_amount(scale or valid_df),
            "log_amount": F.log1p("amount"),
            "hour_of_day": utc_hour("transaction_timestamp"),
        }
    )


def card_gold(silver: DataFrame) -> DataFrame:
    """Add a feature vector and a hashed surrogate key to silver rows. Duplicates share a key."""
    return silver.withColumns(
        {
            "transaction_id": surrogate_key("time", "amount", "v1", "v2"),
            "features": feature_vector(schemas.CARD_FEATURES),
        }
    ).selectExpr(*schemas.CARD_GOLD.names)


def transaction_bronze(raw: DataFrame, source: Column | str) -> DataFrame:
    """Add lineage, convert empty strings to null and parse the timestamp (null if invalid)."""
    parsed = with_column_evaluated_once(
        raw, "transaction_timestamp", parse_instant(F.col("timestamp"))
    )
    bronze = parsed.withColumns(
        {**_cleaned_transaction_fields(), **lineage_columns(source)}
    )
    with_line_id = with_missing_columns(bronze, {"line_id": F.lit(None).cast("long")})
    return with_line_id.selectExpr(*schemas.TRANSACTION_BRONZE.names)


@built_once
def _cleaned_transaction_fields() -> dict[str, Column]:
    string_columns = (
        field.name for field in schemas.TRANSACTIONS if field.dataType == schemas.STRING
    )
    return {
        **{name: empty_as_null(F.col(name)) for name in string_columns},
        "transaction_date": utc_date("transaction_timestamp"),
    }


def is_valid_transaction() -> Column:
    """Check that a bronze transaction has a valid timestamp and a finite amount."""
    return F.isnotnull("transaction_timestamp") & is_finite("amount")


def transaction_gold(
    bronze: DataFrame, scale: AmountScale | DataFrame | None = None
) -> DataFrame:
    """Keep valid transactions and add amount and hour features and a feature vector.

    By default the amount is normalised over all of bronze, including rows without a timestamp.
    """
    with_features = bronze.filter(is_valid_transaction()).withColumns(
        {
            "normalised_amount": normalised_amount(bronze if scale is None else scale),
            "log_amount": F.log1p(F.abs("amount")),
            "hour_of_day": utc_hour("transaction_timestamp"),
        }
    )
    with_vector = with_features.withColumn(
        "features", feature_vector(schemas.TRANSACTION_FEATURES)
    )
    return with_vector.selectExpr(*schemas.TRANSACTION_GOLD.names)


def pseudonymize_ids(transactions: DataFrame, salt: str) -> DataFrame:
    """Replace customer and device IDs with one-way HMAC tokens."""
    column_mapping = {"customer_id": "customer_token", "device_id": "device_token"}
    tokens = {name: hmac_token(F.col(name), salt) for name in column_mapping}
    return transactions.withColumns(tokens).withColumnsRenamed(column_mapping)
