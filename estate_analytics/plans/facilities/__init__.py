"""Facility analytics for buildings, staff, parking spaces and recreation rooms."""
