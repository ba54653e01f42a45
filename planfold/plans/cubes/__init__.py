"""Scenario cubes: monthly series at several grains, stored as one document per territory."""
