"""Column expressions shared by the reports and the guarded changes."""

from ledgerloom.functions.money import line_revenue, signed_amount

__all__ = ["line_revenue", "signed_amount"]
