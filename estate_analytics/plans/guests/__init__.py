"""Guest visit analytics: visit timing, host activity and anomaly detection."""
