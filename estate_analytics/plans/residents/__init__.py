"""Resident analytics: duplicate registrations, tenant counts and engagement metrics."""
