"""Velocity, geo, device and amount policies as expressions over payment and customer features.

Customer features come from a stored profile or from the customer's payment history. The required
columns are ``tx_count_24h``, ``known_country_count``, ``country_known``, ``known_device_count``
and ``device_known``. Detail messages also require ``usual_countries``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import concat_ws_or_default
from riskloom.settings import Rules
from riskloom.vocabulary import POLICY_VERDICT_COLUMNS


@dataclass(frozen=True, eq=False)
class Policy:
    """A policy defined by ordered (condition, verdict, details) rules. The first match applies."""

    name: str
    objections: list[tuple[Column, str, Column]]
    passed: Column
    threshold: float | None = None
    observed: Column | None = None

    def verdict(self) -> Column:
        """Return the policy verdict: 'pass', 'warn' or 'fail'."""
        branches = (
            F.when(condition, verdict) for condition, verdict, _ in self.objections
        )
        return F.coalesce(*branches, F.lit("pass"))

    def result(self) -> Column:
        """Return a struct of the policy name, verdict, details, threshold and observed value."""
        branches = (
            F.when(condition, details) for condition, _, details in self.objections
        )
        return F.struct(
            F.lit(self.name).alias("policy_name"),
            self.verdict().alias("verdict"),
            F.coalesce(*branches, self.passed).alias("details"),
            F.lit(self.threshold).cast("double").alias("threshold"),
            F.lit(self.observed).cast("double").alias("observed_value"),
        )


def velocity_policy(rules: Rules) -> Policy:
    """Build the policy that checks the customer's 24-hour payment count against the limit."""
    count = F.col("tx_count_24h")
    limit = rules.velocity_limit
    over_limit_message = F.format_string(
        f"Customer has %d transactions in 24h (limit: {limit})", count
    )
    near_limit_message = F.format_string(
        f"Customer nearing velocity limit: %d/{limit} in 24h", count
    )
    return Policy(
        "velocity_24h",
        [
            (count > limit, "fail", over_limit_message),
            (count > limit * rules.velocity_warning_share, "warn", near_limit_message),
        ],
        passed=F.format_string(f"Velocity OK: %d/{limit} in 24h", count),
        threshold=limit,
        observed=count,
    )


def geo_policy() -> Policy:
    """Build the policy that checks the payment country against the customer's usual countries."""
    country = F.col("country")
    usual_countries = F.col("usual_countries")
    no_history_message = F.lit(
        "No country history available — cannot evaluate geo risk"
    )
    mismatch_message = F.format_string(
        "Country %s not in usual countries ['%s']",
        country,
        F.array_join(usual_countries, "', '"),
    )
    return Policy(
        "geo_mismatch",
        [
            (F.col("known_country_count") == 0, "warn", no_history_message),
            (country.isNull(), "warn", F.lit("No country provided")),
            (~F.col("country_known"), "fail", mismatch_message),
        ],
        passed=F.format_string("Country %s matches usual pattern", country),
    )


def device_policy() -> Policy:
    """Build the policy that checks for a known customer device. Messages truncate the device ID."""
    device_id = F.col("device_id")
    mismatch_message = F.format_string(
        "Device %s... not in known devices", device_id.substr(1, 12)
    )
    return Policy(
        "device_mismatch",
        [
            (
                device_id.isNull() | (device_id == ""),
                "warn",
                F.lit("No device_id provided"),
            ),
            (
                F.col("known_device_count") == 0,
                "warn",
                F.lit("No device history available"),
            ),
            (~F.col("device_known"), "fail", mismatch_message),
        ],
        passed=F.lit("Device matches known profile"),
    )


def amount_policy(rules: Rules) -> Policy:
    """Build the policy that checks the amount against the high and critical thresholds."""
    amount = F.col("amount")

    def format_message(level: str, threshold: float) -> Column:
        return F.format_string(
            f"Amount $%.2f exceeds {level} threshold ${threshold:.2f}", amount
        )

    return Policy(
        "amount_threshold",
        [
            (
                amount >= rules.critical_amount,
                "fail",
                format_message("critical", rules.critical_amount),
            ),
            (
                amount >= rules.high_amount,
                "warn",
                format_message("high", rules.high_amount),
            ),
        ],
        passed=F.format_string("Amount $%.2f within normal range", amount),
        threshold=rules.high_amount,
        observed=amount,
    )


def all_policies(rules: Rules) -> list[Policy]:
    """Return all four policies in reporting order."""
    return [velocity_policy(rules), geo_policy(), device_policy(), amount_policy(rules)]


def policies_with_verdict(verdict: str) -> Column:
    """Return the names of policies whose verdict column equals ``verdict``, in policy order."""
    names = (
        F.when(F.col(column) == verdict, name).otherwise("")
        for name, column in POLICY_VERDICT_COLUMNS.items()
    )
    return F.array_remove(F.array(*names), "")


def compliance_summary() -> Column:
    """Build a one-line summary with the counts and names of policy failures and warnings."""

    def summarize_verdict(verdict: str) -> Column:
        names = policies_with_verdict(verdict)
        prefix = F.concat(
            F.size(names).cast("string"), F.lit(f" policy {verdict.upper()}: ")
        )
        return F.when(F.size(names) > 0, F.concat(prefix, F.array_join(names, ", ")))

    return concat_ws_or_default(
        "; ",
        [summarize_verdict("fail"), summarize_verdict("warn")],
        "All policies passed",
    )
