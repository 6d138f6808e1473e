"""Readers for input tables and raw API responses in the landing zone."""
