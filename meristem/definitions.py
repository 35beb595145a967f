"""Business constants shared by models, marts and metrics, using normalized staging values."""

# Order statuses.
COMPLETED = "completed"
REFUNDED = "refunded"
FAILED = "failed"
ORDER_STATUSES = (COMPLETED, "cancelled", REFUNDED, "pending", FAILED)

# Statuses that count as revenue, and alternative policies that finance may want to compare.
REVENUE_STATUSES = (COMPLETED,)
REVENUE_POLICIES = {
    "standard": REVENUE_STATUSES,
    "booked": (COMPLETED, "pending"),
    "charged": (COMPLETED, REFUNDED),
}

# Marketing event types that mark a customer lifecycle stage.
SIGNUP = "signup"
ACTIVATION = "activation"

# Marketing event types that count as engagement.
ENGAGEMENT_TYPES = (
    "ad_view",
    "ad_click",
    "site_visit",
    "pricing_view",
    "email_open",
    "email_click",
)

EVENT_TYPES = (SIGNUP, ACTIVATION, *ENGAGEMENT_TYPES)

PRO_PLAN = "pro"

# Acquisition channels that a metric request may filter on.
APPROVED_CHANNELS = ("organic", "paid_search", "paid_social", "referral")
ALL_CHANNELS = "all"

# Channels that a marketing event may come from. Email reaches only existing contacts.
MARKETING_CHANNELS = (*APPROVED_CHANNELS, "email")
