"""Readers and writers for input tables, delivery files, job outputs, upsert tables and the audit trail."""
