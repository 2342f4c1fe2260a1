"""Manual labeling: analyst work queues and label analysis."""
