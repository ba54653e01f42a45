"""Managerial P&L, planning scenarios and plan-versus-actual reporting on Spark."""

__version__ = "0.1.0"
