"""The managerial P&L, built from unit economics and from the long-format cube."""
