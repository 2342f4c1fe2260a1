SELECT report_id, capitalized_terms, euro_mentions, key_entities FROM rule_records
