"""Typed readers for the service tables, request log, code and session events,
metric samples and access logs, plus the relational-database copy jobs."""
