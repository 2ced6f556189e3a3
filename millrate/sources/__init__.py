"""Readers for roll, address and totals text in three dialects."""
