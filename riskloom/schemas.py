"""Explicit schemas for the inputs and the stored layers. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)
DOUBLE_ARRAY = ArrayType(DOUBLE)
FEATURE_MAP = MapType(STRING, DOUBLE)


def build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
CARD_FEATURES = (*COMPONENTS, "normalised_amount", "hour_of_day")
TRANSACTION_FEATURES = ("amount", "normalised_amount", "log_amount", "hour_of_day")

_COMPONENT_FIELDS = dict.fromkeys(COMPONENTS, DOUBLE)

CARD_ROWS = build_schema(
    time=DOUBLE, **_COMPONENT_FIELDS, amount=DOUBLE, **{"class": INT}
)

TRANSACTIONS = build_schema(
    transaction_id=STRING,
    customer_id=STRING,
    merchant_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    country=STRING,
    channel=STRING,
    device_id=STRING,
    timestamp=STRING,
    label=INT,
    scenario_type=STRING,
    dataset_source=STRING,
)

DELIVERY_LINES = build_schema(
    line_id=LONG, source_file=STRING, line_no=INT, line=STRING
)

SCORE_REQUESTS = build_schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    schema_version=STRING,
    trace_id=STRING,
    transaction_id=STRING,
    customer_id=STRING,
    merchant_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    country=STRING,
    channel=STRING,
    device_id=STRING,
    timestamp=TIMESTAMP,
    dataset_source=STRING,
    scenario_type=STRING,
    label=INT,
    features=FEATURE_MAP,
)

FEATURE_LOADS = build_schema(
    load_id=LONG, transaction_id=STRING, loaded_at=TIMESTAMP, features=FEATURE_MAP
)

# gold_table is the source table of a published feature map; it is null for bulk loads.
STORED_FEATURES = build_schema(*FEATURE_LOADS, gold_table=STRING)

CUSTOMER_PROFILES = build_schema(
    customer_id=STRING,
    tx_count_24h=LONG,
    usual_countries=STRING_ARRAY,
    known_devices=STRING_ARRAY,
)

REVIEW_REPLIES = build_schema(
    reply_id=LONG, transaction_id=STRING, replied_at=TIMESTAMP, response=STRING
)

AUDIT_LINES = build_schema(line_id=LONG, log_date=DATE, line=STRING)

POLICY_RESULTS = ArrayType(
    build_schema(
        policy_name=STRING,
        verdict=STRING,
        details=STRING,
        threshold=DOUBLE,
        observed_value=DOUBLE,
    )
)

REVIEW_CASES = build_schema(
    case_id=STRING,
    schema_version=STRING,
    trace_id=STRING,
    transaction_id=STRING,
    decision=STRING,
    risk_score=DOUBLE,
    risk_level=STRING,
    reasons=STRING_ARRAY,
    policy_results=POLICY_RESULTS,
    status=STRING,
    assigned_to=STRING,
    resolution_notes=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

CASE_UPDATES = build_schema(
    update_id=LONG,
    case_id=STRING,
    status=STRING,
    assigned_to=STRING,
    resolution_notes=STRING,
    updated_at=TIMESTAMP,
)

MODEL_RUNS = build_schema(
    model_version=STRING,
    dataset=STRING,
    split=STRING,
    test_size=LONG,
    train_size=LONG,
    pr_auc=DOUBLE,
    roc_auc=DOUBLE,
    precision_weighted=DOUBLE,
    recall_weighted=DOUBLE,
    f1_weighted=DOUBLE,
    fraud_precision=DOUBLE,
    fraud_recall=DOUBLE,
    tp=LONG,
    fp=LONG,
    tn=LONG,
    fn=LONG,
    evaluated_at=STRING,
)

_CARD_LINEAGE = {
    "transaction_date": DATE,
    "transaction_timestamp": TIMESTAMP,
    "ingestion_timestamp": TIMESTAMP,
    "source_file": STRING,
    "dataset_source": STRING,
}

CARD_BRONZE = build_schema(*CARD_ROWS, **_CARD_LINEAGE)

CARD_SILVER = build_schema(
    time=DOUBLE,
    **_COMPONENT_FIELDS,
    amount=DOUBLE,
    label=INT,
    **_CARD_LINEAGE,
    normalised_amount=DOUBLE,
    log_amount=DOUBLE,
    hour_of_day=INT,
)

CARD_GOLD = build_schema(
    transaction_id=STRING,
    transaction_date=DATE,
    transaction_timestamp=TIMESTAMP,
    time=DOUBLE,
    amount=DOUBLE,
    normalised_amount=DOUBLE,
    log_amount=DOUBLE,
    hour_of_day=INT,
    **_COMPONENT_FIELDS,
    features=DOUBLE_ARRAY,
    label=INT,
    dataset_source=STRING,
)

# line_id identifies the row's source line in a delivery; it is null for bulk-loaded rows.
TRANSACTION_BRONZE = build_schema(
    *(field for field in TRANSACTIONS if field.name != "timestamp"),
    transaction_timestamp=TIMESTAMP,
    transaction_date=DATE,
    ingestion_timestamp=TIMESTAMP,
    source_file=STRING,
    line_id=LONG,
)

TRANSACTION_GOLD = build_schema(
    transaction_id=STRING,
    customer_id=STRING,
    merchant_id=STRING,
    amount=DOUBLE,
    normalised_amount=DOUBLE,
    log_amount=DOUBLE,
    currency=STRING,
    country=STRING,
    channel=STRING,
    device_id=STRING,
    transaction_date=DATE,
    transaction_timestamp=TIMESTAMP,
    hour_of_day=INT,
    features=DOUBLE_ARRAY,
    label=INT,
    scenario_type=STRING,
    dataset_source=STRING,
    line_id=LONG,
)

REPLAY_RESULTS = build_schema(
    transaction_id=STRING,
    dataset_source=STRING,
    scenario_type=STRING,
    label=INT,
    decision=STRING,
    risk_score=DOUBLE,
    risk_level=STRING,
    llm_used=BOOLEAN,
    latency_ms=DOUBLE,
    reasons=STRING,
)

TRANSACTION_DECISIONS = build_schema(
    *REPLAY_RESULTS,
    transaction_timestamp=TIMESTAMP,
    amount=DOUBLE,
    line_id=LONG,
    hour_of_day=INT,
    normalised_amount=DOUBLE,
)

DECISION_METRICS = build_schema(
    dataset_source=STRING,
    error_rows=LONG,
    tp=LONG,
    fp=LONG,
    tn=LONG,
    fn=LONG,
    accuracy=DOUBLE,
    fraud_precision=DOUBLE,
    fraud_recall=DOUBLE,
)

DECISIONS = build_schema(
    request_id=LONG,
    received_at=TIMESTAMP,
    trace_id=STRING,
    transaction_id=STRING,
    dataset_source=STRING,
    scenario_type=STRING,
    decision=STRING,
    risk_score=DOUBLE,
    risk_level=STRING,
    triage_score=DOUBLE,
    reasons=STRING_ARRAY,
    policy_results=POLICY_RESULTS,
    llm_used=BOOLEAN,
    prompt_hash=STRING,
    latency_ms=DOUBLE,
    model_version=STRING,
)

# One row per LLM call. page_ran_out marks the last call of a page that ended with work pending.
MODEL_REPLIES = build_schema(
    batch_date=DATE,
    received_at=TIMESTAMP,
    request_id=LONG,
    prompt_hash=STRING,
    response=STRING,
    latency_ms=DOUBLE,
    page_ran_out=BOOLEAN,
)

# An audit event as written to the JSON Lines log.
AUDIT_RECORDS = build_schema(
    schema_version=STRING,
    trace_id=STRING,
    event_id=STRING,
    transaction_id=STRING,
    dataset_source=STRING,
    agent_name=STRING,
    action=STRING,
    decision=STRING,
    risk_score=DOUBLE,
    reasons=STRING_ARRAY,
    scenario_type=STRING,
    model_version=STRING,
    policy_result=STRING,
    llm_used=BOOLEAN,
    prompt_hash=STRING,
    latency_ms=DOUBLE,
    timestamp=TIMESTAMP,
    metadata=MapType(STRING, STRING),
)

# An audit event as loaded from the log; free-form metadata is kept as a JSON string. source_file
# and line_no are populated when the event is loaded from the daily directories.
AUDIT_EVENTS = build_schema(
    *(field for field in AUDIT_RECORDS if field.name not in ("timestamp", "metadata")),
    event_time=TIMESTAMP,
    metadata=STRING,
    line_id=LONG,
    source_file=STRING,
    line_no=LONG,
    log_date=DATE,
)
