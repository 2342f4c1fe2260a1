"""Bronze, silver and gold layers for incidents ingested from source systems."""
