"""Column-level building blocks: the funnel vocabulary and exact arithmetic."""

from leadflow.functions.vocabulary import (
    CONVERSION_REASON,
    EARLY_STAGES,
    FUNNEL_STAGES,
    FUNNEL_STEPS,
    INTRODUCTION_REASON,
    REASON_PRIORITY,
    SUCCESSFUL,
    UNSUCCESSFUL,
)
from leadflow.functions.columns import (
    conversion_call,
    day_difference,
    descending_key,
    int_div,
    percent_2dp,
    reason_rank,
    stage_rank,
    successful_call,
    tidy_label,
    tidy_reason,
    truncated_mean,
    whole_percent,
)

__all__ = [
    "CONVERSION_REASON",
    "EARLY_STAGES",
    "FUNNEL_STAGES",
    "FUNNEL_STEPS",
    "INTRODUCTION_REASON",
    "REASON_PRIORITY",
    "SUCCESSFUL",
    "UNSUCCESSFUL",
    "conversion_call",
    "day_difference",
    "descending_key",
    "int_div",
    "percent_2dp",
    "reason_rank",
    "stage_rank",
    "successful_call",
    "tidy_label",
    "tidy_reason",
    "truncated_mean",
    "whole_percent",
]
