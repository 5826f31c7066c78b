"""The four standard reports, the two computed monetary columns, and their SQL views and functions."""
