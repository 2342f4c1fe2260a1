"""Risk categories, severities and statuses used to label incidents."""

# The seven Basel operational-risk event types.
INTERNAL_FRAUD = "Internal Fraud"
EXTERNAL_FRAUD = "External Fraud"
EMPLOYMENT_PRACTICES = "Employment Practices & Workplace Safety"
CLIENT_PRACTICES = "Clients, Products & Business Practices"
PHYSICAL_DAMAGE = "Damage to Physical Assets"
BUSINESS_DISRUPTION = "Business Disruption & System Failures"
PROCESS_MANAGEMENT = "Execution, Delivery & Process Management"

CATEGORIES = (
    INTERNAL_FRAUD,
    EXTERNAL_FRAUD,
    EMPLOYMENT_PRACTICES,
    CLIENT_PRACTICES,
    PHYSICAL_DAMAGE,
    BUSINESS_DISRUPTION,
    PROCESS_MANAGEMENT,
)

# Severity levels in ascending order. Urgent levels require action within a day.
SEVERITIES = ("Low", "Medium", "High", "Critical")
URGENT_SEVERITIES = ("High", "Critical")

# Incident lifecycle statuses.
OPEN = "Open"
IN_PROGRESS = "In Progress"
CLOSED = "Closed"

# Placeholder for a label missing from a language model's reply.
UNKNOWN_LABEL = "Unknown"
