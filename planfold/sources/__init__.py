"""Readers for the input tables and the exports, sheets and documents they contain."""
