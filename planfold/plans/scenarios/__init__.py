"""The scenario store: loading, replacing, extracting and auditing scenarios."""
