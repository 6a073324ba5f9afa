"""Additive rule-based scoring: a lightweight triage score and a more detailed risk score."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import nan_as_null
from riskloom.functions.text import concat_ws_or_default

# Signal thresholds.
VERY_HIGH_AMOUNT = 5000.0
HIGH_AMOUNT = 2000.0
MICRO_AMOUNT = 1.0
LAST_NIGHT_HOUR = 5
AMOUNT_OUTLIER_SIGMAS = 3.0
COMPONENT_OUTLIER_THRESHOLD = -5.0

# Weight added to the risk score when a card component is an outlier.
COMPONENT_WEIGHTS = {"v14": 0.25, "v17": 0.15, "v12": 0.1, "v10": 0.1, "v3": 0.05}

# Minimum score for each risk level above "low".
RISK_LEVEL_THRESHOLDS = {"critical": 0.8, "high": 0.6, "medium": 0.3}


@dataclass(frozen=True, eq=False)
class Signal:
    """A condition that adds a weight to a score and, optionally, a message to its explanation."""

    fires: Column
    weight: float
    message: Column | None = None


def _amount_bands() -> tuple[Column, Column, Column]:
    """Return mutually exclusive conditions for a very high, high or micro-charge ``amount``."""
    amount = nan_as_null("amount")
    return (
        amount > VERY_HIGH_AMOUNT,
        (amount > HIGH_AMOUNT) & (amount <= VERY_HIGH_AMOUNT),
        (amount > 0) & (amount < MICRO_AMOUNT),
    )


def triage_signals() -> list[Signal]:
    """Build triage signals from ``amount``, ``hour_of_day``, ``channel``, ``v14`` and ``v17``."""
    is_very_high, is_high, is_micro = _amount_bands()
    is_night = F.col("hour_of_day").between(0, LAST_NIGHT_HOUR)
    channel = F.coalesce("channel", F.lit("online"))
    fmt = F.format_string
    return [
        Signal(is_very_high, 0.35, fmt("Very high amount: $%.2f", "amount")),
        Signal(is_high, 0.2, fmt("High amount: $%.2f", "amount")),
        Signal(
            is_micro, 0.15, fmt("Micro-charge: $%.2f (card testing signal)", "amount")
        ),
        Signal(F.col("amount") < 0, 0.1, F.lit("Refund transaction")),
        Signal(is_night, 0.15, fmt("Late-night transaction (hour=%d)", "hour_of_day")),
        Signal(channel == "atm", 0.05),
        Signal(channel == "online", 0.02),
        Signal(_is_outlier("v14"), 0.25, fmt("V14=%.2f (strong fraud signal)", "v14")),
        Signal(_is_outlier("v17"), 0.15, fmt("V17=%.2f (fraud signal)", "v17")),
    ]


def risk_signals() -> list[Signal]:
    """Build risk signals from ``amount``, ``normalised_amount`` and the weighted components."""
    is_very_high, is_high, is_micro = _amount_bands()
    is_amount_outlier = nan_as_null("normalised_amount") > AMOUNT_OUTLIER_SIGMAS
    fmt = F.format_string
    return [
        Signal(is_very_high, 0.3, fmt("amount=$%.2f >$5K", "amount")),
        Signal(is_high, 0.15, fmt("amount=$%.2f >$2K", "amount")),
        Signal(is_micro, 0.2, fmt("micro-charge $%.2f", "amount")),
        Signal(
            is_amount_outlier,
            0.2,
            fmt("normalised_amount=%.2f (>3σ)", "normalised_amount"),
        ),
        *(
            Signal(_is_outlier(name), weight, fmt(f"{name.upper()}=%.2f", name))
            for name, weight in COMPONENT_WEIGHTS.items()
        ),
    ]


def _is_outlier(component: str) -> Column:
    return F.col(component) < COMPONENT_OUTLIER_THRESHOLD


def has_outlier_component() -> Column:
    """Return whether any component is an outlier. If not, components do not affect the score."""
    return F.least(*COMPONENT_WEIGHTS) < COMPONENT_OUTLIER_THRESHOLD


def score(signals: list[Signal]) -> Column:
    """Sum the weights of triggered signals, capped at 1. Null conditions do not trigger a signal.

    Weights are added as doubles in list order, and that order is part of the rules: floating-point
    error leaves some sums just below a threshold (e.g. 0.7999999999999999), so they do not meet it.
    """
    total = F.lit(0.0)
    for signal in signals:
        total = total + F.when(signal.fires, signal.weight).otherwise(0.0)
    return F.least(total, F.lit(1.0))


def explanation(signals: list[Signal], default: str) -> Column:
    """Concatenate the messages of triggered signals, or return ``default`` if there are none."""
    messages = [
        F.when(signal.fires, signal.message)
        for signal in signals
        if signal.message is not None
    ]
    return concat_ws_or_default("; ", messages, default)


def risk_level(risk_score: Column) -> Column:
    """Map an unrounded risk score to its risk level."""
    branches = (
        F.when(risk_score >= threshold, level)
        for level, threshold in RISK_LEVEL_THRESHOLDS.items()
    )
    return F.coalesce(*branches, F.lit("low"))
