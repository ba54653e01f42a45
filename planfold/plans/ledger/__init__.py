"""Extracts and variance reports from the ledger of planning versions."""
