"""Tests for the planfold library."""
