"""Domain constants and business thresholds shared across jobs."""

from decimal import Decimal

# Accepted values for categorical columns after cleaning.
ORDER_STATUSES = ("completed", "cancelled", "pending")
REGIONS = ("northeast", "southeast", "midwest", "west", "southwest")
PLAN_TIERS = {"starter": 1, "professional": 2, "enterprise": 3}
ACTIVITY_STATUSES = ("never_ordered", "active", "at_risk", "churned")

# Days without a completed order after which a contractor is considered no longer active, a churn
# risk, and churned, respectively.
ACTIVE_DAYS = 30
CHURN_RISK_DAYS = 60
CHURN_DAYS = 90

# Allowed difference between an order header and the sum of its lines; sources round differently.
AMOUNT_TOLERANCE = Decimal("0.01")
