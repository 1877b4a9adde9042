"""Values of the funnel tables that the reports match on.

All matches are exact: ``'Successful'`` or ``'successful '`` is not a
successful call. Callers with untidy data should clean it at ingest, not here.
"""

# Call status values.
SUCCESSFUL = "successful"
UNSUCCESSFUL = "unsuccessful"

# The reason of the call that converts a lead, and of the first call to it.
CONVERSION_REASON = "successful_conversion"
INTRODUCTION_REASON = "lead_introduction"

# Call reasons from the most to the least advanced step. The position (1-8) is
# the tie-break priority when a lead has several calls on its latest date.
REASON_PRIORITY = (
    "successful_conversion",
    "interested_for_conversion",
    "followup_for_conversion",
    "followup_for_consideration",
    "post_demo_followup",
    "demo_not_attended",
    "demo_schedule",
    "lead_introduction",
)

# The eight call steps of the funnel in the order a lead passes them.
FUNNEL_STEPS = tuple(reversed(REASON_PRIORITY))

# Stages whose successful calls count as follow-up attempts before conversion.
EARLY_STAGES = ("lead", "awareness", "consideration")

# The four lead stages in the order a lead moves through them.
FUNNEL_STAGES = ("lead", "awareness", "consideration", "conversion")
