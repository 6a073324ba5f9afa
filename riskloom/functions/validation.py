"""Validation rules for requests, decisions and cases.

Each rule set maps a field name to a condition that is true for valid values. A condition that
evaluates to null is a violation, so rules for optional fields must explicitly allow null.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import vocabulary
from riskloom.functions.numbers import is_finite
from riskloom.functions.reuse import built_once

_CODE_LENGTH = 3


def all_rules_pass(rules: Mapping[str, Column]) -> Column:
    """Return whether every field passes validation. Cheaper than computing ``violations``."""
    return F.coalesce(reduce(and_, rules.values()), F.lit(False))


def violations(rules: Mapping[str, Column]) -> Column:
    """Return the names of fields that fail validation, in rule order."""
    names = (F.when(is_valid, "").otherwise(field) for field, is_valid in rules.items())
    return F.array_remove(F.array(*names), "")


def _is_null_or_in(field: str, allowed: tuple) -> Column:
    return F.isnull(field) | F.col(field).isin(*allowed)


@built_once
def request_rules() -> dict[str, Column]:
    """Return the validation rules a request must pass before scoring."""
    return {
        "transaction_id": F.isnotnull("transaction_id"),
        "customer_id": F.isnotnull("customer_id"),
        "merchant_id": F.isnotnull("merchant_id"),
        "amount": is_finite("amount") & (F.col("amount") >= 0),
        "currency": F.isnull("currency") | (F.length("currency") <= _CODE_LENGTH),
        "country": F.length("country") <= _CODE_LENGTH,
        "dataset_source": _is_null_or_in("dataset_source", vocabulary.DATASET_SOURCES),
        "scenario_type": _is_null_or_in("scenario_type", vocabulary.SCENARIOS),
        "label": _is_null_or_in("label", (0, 1)),
        "features": F.isnull("features")
        | F.forall(F.map_values("features"), F.isnotnull),
    }


@built_once
def request_violations() -> Column:
    """Return the names of scoring request fields that fail validation."""
    return violations(request_rules())


def _is_valid_policy_result(result: Column) -> Column:
    has_name = result["policy_name"].isNotNull()
    return (
        has_name
        & result["verdict"].isNotNull()
        & result["verdict"].isin(*vocabulary.VERDICTS)
    )


def decision_rules() -> dict[str, Column]:
    """Return the validation rules for a decision and its nested policy results."""
    policy_results = F.col("policy_results")
    return {
        "trace_id": F.isnotnull("trace_id"),
        "transaction_id": F.isnotnull("transaction_id"),
        "decision": F.col("decision").isin(*vocabulary.DECISIONS),
        "risk_score": F.col("risk_score").between(0, 1),
        "risk_level": F.col("risk_level").isin(*vocabulary.RISK_LEVELS),
        "policy_results": policy_results.isNull()
        | F.forall(policy_results, _is_valid_policy_result),
    }


def case_rules() -> dict[str, Column]:
    """Return the validation rules for a review case: the decision rules plus a status check."""
    return {
        **decision_rules(),
        "status": _is_null_or_in("status", vocabulary.CASE_STATUSES),
    }
