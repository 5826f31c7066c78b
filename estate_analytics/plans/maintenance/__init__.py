"""Table maintenance: deletes that preserve referential integrity, upserts, refreshes and key rotation."""
