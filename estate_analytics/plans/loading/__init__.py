"""Load rows into stored tables, enforcing the declared constraints."""
