"""Sinks that publish results atomically, so readers never see a partially written table."""
