"""Help-desk domain constants and business thresholds."""

# Accepted values for the categorical columns.
TEAMS = ("billing", "technical", "general", "escalations")
AGENT_LEVELS = ("junior", "mid", "senior")
PLANS = ("free", "starter", "pro", "enterprise")
PRIORITIES = ("low", "normal", "high", "urgent")
STATUSES = ("open", "pending", "solved", "closed")
CHANNELS = ("email", "chat", "phone", "web")
AUTHOR_TYPES = ("agent", "customer")
SLA_PERFORMANCES = ("within_sla", "slightly_breached", "severely_breached")
HEALTH_TIERS = ("at_risk", "needs_attention", "no_contact", "healthy")

# Statuses in which a ticket needs no more work.
RESOLVED_STATUSES = ("solved", "closed")

# First-response SLA target in hours, by ticket priority.
SLA_TARGET_HOURS = {"low": 48, "normal": 24, "high": 8, "urgent": 2}

# Breaches up to this multiple of the SLA target are classified as slight.
SLIGHT_BREACH_FACTOR = 1.5

# Health tier thresholds: a tier applies if escalations are above or mean CSAT is below its value.
AT_RISK_ESCALATIONS, AT_RISK_CSAT = 2, 2.5
ATTENTION_ESCALATIONS, ATTENTION_CSAT = 0, 3.5

# Upper bound of each escalation risk tier, and the fallback for probabilities outside (0, 1].
RISK_TIER_EDGES = {"low": 0.25, "medium": 0.5, "high": 0.75, "critical": 1.0}
NO_RISK_TIER = "nan"
RISK_TIERS = (*RISK_TIER_EDGES, NO_RISK_TIER)
ALERT_TIERS = ("high", "critical")

# A ticket is predicted to escalate above this probability.
ESCALATION_THRESHOLD = 0.5

# Customers above this monthly recurring revenue are classified as high-value.
HIGH_VALUE_MRR = 500

# Queue that handles each predicted category; every other category goes to the default.
CATEGORY_ROUTES = {
    "billing": "billing",
    "bug": "bug",
    "performance": "technical",
    "integration": "technical",
}
DEFAULT_ROUTE = "general"
