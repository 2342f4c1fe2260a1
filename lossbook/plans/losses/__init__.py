"""Loss analytics: periodic totals, distribution tails and anomaly detection."""
