"""Identity resolution: the staff golden record, cross-system id mappings and the org hierarchy."""
