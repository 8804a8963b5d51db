"""Generic DataFrame operators with no logbook-specific logic."""
