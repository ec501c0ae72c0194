"""Training-data preparation for language models: filters, near duplicates, packing, redaction."""
