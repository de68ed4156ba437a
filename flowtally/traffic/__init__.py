"""Traffic sensor readings: cleaning, replay, live metrics and alerts, storage and reports."""
