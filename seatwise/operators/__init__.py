"""Reusable distributed operators: skew-safe running counts and ranks,
interval-overlap joins, keyset paging and serial rule resolution."""
