"""Prompt construction and response parsing for LLM investigations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import strict_json
from riskloom.functions.reuse import built_once
from riskloom.functions.text import decimal_number
from riskloom.functions.times import to_micros
from riskloom.operators.frames import Steps, with_column_evaluated_once, with_steps
from riskloom.operators.running import EVENT_TIME_COL, MAX, as_of
from riskloom.operators.skew import first_per_key, heavy_keys, lookup_join
from riskloom.settings import DEFAULT_LIMITS, ReviewLimits
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.vocabulary import DECISIONS

ARRIVAL_ORDER = ("received_at", "request_id")

_MAX_QUOTED_LENGTH = 200


def review_queue(assessed: DataFrame) -> DataFrame:
    """Select requests that need review, with non-passing policy results as ``objections``."""
    policy_failures = F.filter(
        "policy_results", lambda result: result["verdict"] != "pass"
    )
    columns = ("transaction_id", "amount", "country", "channel", "risk_score")
    queued = assessed.filter("needs_review")
    return queued.select(
        "request_id", "received_at", *columns, policy_failures.alias("objections")
    )


@built_once
def evidence() -> Column:
    """Build the JSON payload sent to the model for a queue row, without customer identifiers."""
    policy_failures = F.transform(
        "objections",
        lambda result: F.struct(
            result["policy_name"].alias("policy"),
            result["verdict"].alias("verdict"),
            result["details"].alias("details"),
        ),
    )
    # Adding zero normalises -0.0 to 0.0, so equal amounts serialise identically.
    amount = (F.col("amount") + 0.0).alias("amount")
    fields = ("transaction_id", amount, "country", "channel", "risk_score")
    return F.to_json(F.struct(*fields, policy_failures.alias("policy_failures")))


def with_prompts(queue: DataFrame, limits: ReviewLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``evidence``, a ``prompt_hash`` for auditing and a model-specific ``cache_key``.

    The hashes may be persisted but the evidence must not be, so checkpoint before this step,
    not after.
    """
    system_prompt = F.lit(limits.system_text)
    payload = F.struct(
        F.lit(limits.model).alias("model"),
        system_prompt.alias("system"),
        F.col("evidence").alias("user"),
    )
    return queue.withColumn("evidence", evidence()).withColumns(
        {
            "prompt_hash": F.sha2(
                F.concat(system_prompt, F.lit("||"), "evidence"), 256
            ),
            "cache_key": F.sha2(F.to_json(payload), 256),
        }
    )


def with_verdicts(replies: DataFrame) -> DataFrame:
    """Parse ``response`` into ``parsed``, ``decision``, ``confidence`` and ``reasoning``.

    A response is escalated unless it is a single, correctly typed JSON object with a known decision.
    """
    reply, steps = _verdict_parse_steps()
    return with_steps(with_column_evaluated_once(replies, "_reply", reply), steps).drop(
        "_reply"
    )


@built_once
def _verdict_parse_steps() -> tuple[Column, Steps]:
    """Return the expression for the parsed ``_reply`` and the steps that derive columns from it."""
    response = F.coalesce("response", F.lit(""))
    reply = F.col("_reply")
    parsed = F.col("parsed")
    fields = {
        key: strict_json.field(reply, key)
        for key in ("decision", "confidence", "reasoning")
    }
    decision = strict_json.as_string(fields["decision"])
    decision_matches = (
        F.when(parsed & decision.rlike(rf"(?iu)\A{name}\z"), name) for name in DECISIONS
    )
    confidence = F.coalesce(
        strict_json.as_number(fields["confidence"]),
        decimal_number(
            F.btrim(strict_json.as_string(fields["confidence"]), F.lit(" \t\n\r"))
        ),
    )
    reasoning = F.nvl(
        strict_json.as_string(fields["reasoning"]), F.lit("No reasoning provided")
    )
    error_message = F.concat(
        F.lit("LLM response parse failed — escalating. Raw: "),
        response.substr(1, _MAX_QUOTED_LENGTH),
    )

    def is_valid_or_absent(key: str, value: Column) -> Column:
        return value.isNotNull() | ~F.array_contains(F.json_object_keys(response), key)

    has_valid_types = is_valid_or_absent("decision", decision) & is_valid_or_absent(
        "confidence", confidence
    )
    return strict_json.parse(response, fields), [
        {"parsed": strict_json.is_object(reply) & has_valid_types},
        {
            "decision": F.coalesce(*decision_matches, F.lit("escalate")),
            "confidence": F.coalesce(F.when(parsed, confidence), F.lit(0.0)),
            "reasoning": F.when(parsed, reasoning).otherwise(error_message),
        },
    ]


def with_cached_replies(
    queue: DataFrame,
    replies: DataFrame,
    cache_ttl: timedelta = DEFAULT_LIMITS.cache_lifetime,
) -> DataFrame:
    """Look up the latest unexpired cached response for each queue row's transaction.

    Adds ``cache_hit``, ``reply_id`` and ``response``. Among cache misses with identical evidence,
    only the first has ``needs_call`` set.
    """
    join_keys = ["transaction_id"]
    requests = with_prompts(checkpoint_dataframe(queue)).select(
        *ARRIVAL_ORDER,
        *join_keys,
        "prompt_hash",
        F.unix_micros("received_at").alias(EVENT_TIME_COL),
    )
    responses = replies.filter(F.col("response") != "").select(
        *join_keys,
        F.unix_micros("replied_at").alias(EVENT_TIME_COL),
        F.struct("replied_at", "reply_id", "response").alias("reply"),
    )
    is_heavy_key = heavy_keys(
        requests.select(*join_keys).union(responses.select(*join_keys)), join_keys
    )
    age = F.col(EVENT_TIME_COL) - F.unix_micros("reply.replied_at")
    unexpired_reply = F.when(age < to_micros(cache_ttl), F.col("reply"))
    joined = checkpoint_dataframe(
        as_of(requests, responses, join_keys, MAX, is_heavy_key).withColumn(
            "reply", unexpired_reply
        )
    )

    cache_misses = joined.filter(F.isnull("reply")).select(
        "prompt_hash", *ARRIVAL_ORDER
    )
    first_misses = first_per_key(cache_misses, ["prompt_hash"], ARRIVAL_ORDER).select(
        "prompt_hash", F.col("request_id").alias("caller")
    )
    return lookup_join(joined, first_misses, ["prompt_hash"]).select(
        "request_id",
        "transaction_id",
        F.isnotnull("reply").alias("cache_hit"),
        "reply.reply_id",
        "reply.response",
        F.col("request_id").eqNullSafe(F.col("caller")).alias("needs_call"),
    )
