"""Rule-based and LLM classification of free-text reports into structured records."""
