"""Reusable funnel operators."""

from leadflow.operators.funnel import (
    UNLISTED_FIRST,
    UNLISTED_LAST,
    attach_scalars,
    conversion_by,
    converted_leads,
    dense_rank_values,
    latest_call_order,
    latest_state,
    lead_aging,
    one_row,
    share_of_total,
    team_lead_counts,
)
from leadflow.operators.parts import spread
from leadflow.operators.sequence import consecutive_pairs
from leadflow.operators.shared import CallReductions

__all__ = [
    "CallReductions",
    "UNLISTED_FIRST",
    "UNLISTED_LAST",
    "attach_scalars",
    "consecutive_pairs",
    "conversion_by",
    "converted_leads",
    "dense_rank_values",
    "latest_call_order",
    "latest_state",
    "lead_aging",
    "one_row",
    "share_of_total",
    "spread",
    "team_lead_counts",
]
