"""Billing analytics: apartment and building spend, service usage over time, and billing controls."""
