"""Airspace boundaries and labelling of reports with their containing region."""
