"""Fixed vocabularies and defaults shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime

# Default reporting run time of the jobs; every job also takes ``as_of``.
RUN_AS_OF = datetime(2024, 6, 14, 12, 30)

# Weekday labels, Monday first, as the published forecast writes them.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Weekday indicators of the workload models: every weekday but Friday, the
# base level, in alphabetical order.
WEEKDAY_INDICATORS = ["Mon", "Sat", "Sun", "Thu", "Tue", "Wed"]

# First terms-approval day counted in the daily volume history.
VOLUME_SINCE = date(2017, 1, 1)

# Plan category holding gross approvals.
PLAN_CATEGORY = "gross TILA #"

# Phone queue whose answered calls drive the call model.
CALL_SKILL = "Verification Active Answer"

# Review submission types counted as decisions.
DECISION_TYPES = ["Approval Review", "Cancellation Review", "Escalation Review"]

# Listing attributes used by the dialer model, in feature order.
ATTRIBUTES = [
    "amount", "apr", "finance_charge", "monthly_payment", "effective_yield",
    "estimated_loss", "rating", "total_workflows", "stated_income", "verified_income",
    "is_fraud", "is_pending", "was_ever_pending", "is_prior_borrower",
    "is_first_touch_on_time", "has_legal_name", "is_outbound_sale",
]

# Workflow codes counted by the dialer model, in feature order.
WORKFLOW_CODES = [
    "ADDR", "BANK", "BANK-ST", "BANK-TR", "CRED", "DEBT", "EMAIL", "EMP", "EMP-CALL",
    "EMP-SE", "EMP-TR", "ID", "ID-PHOTO", "INC", "INC-SE-Y1", "INC-SE-Y2", "INC-TR",
    "LIC", "MIL", "OWN", "PHONE", "RES", "SANC", "SSN", "TAX", "TAX-TR", "UTIL",
]

# Forecast id under which dialer-model runs are registered.
DIALER_FORECAST_ID = 20

# Share of expected loan amount counted as gain from a successful call.
GAIN_MARGIN = 0.05

# Two-sided normal quantiles of the autocorrelation bands (95% and 99%).
Z95 = 1.959964
Z99 = 2.575829

# Multiplier of the call-volume bands.
BAND_Z = 1.64


def code_column(code: str) -> str:
    """Feature column of a workflow code: ``INC-SE-Y1`` -> ``n_inc_se_y1``."""
    return "n_" + code.lower().replace("-", "_")
