"""Models trained on historical incidents and reports and evaluated on a later holdout period."""
