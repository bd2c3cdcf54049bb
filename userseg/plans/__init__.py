"""Whole jobs, reports and one function per named query."""
