"""Analytic operators, one module per domain. All are DataFrame -> DataFrame."""
