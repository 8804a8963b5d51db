"""Logbook business rules as DataFrame transformations, shared by jobs, audits and streams."""
