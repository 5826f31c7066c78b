"""Contractor analytics: payables, contract expiry, replacement candidates and visit scheduling."""
