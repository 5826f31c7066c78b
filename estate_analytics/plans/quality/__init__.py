"""Data-quality checks that validate raw rows against the declared rules."""
