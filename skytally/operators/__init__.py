"""Generic DataFrame operators with no aviation-specific logic."""
