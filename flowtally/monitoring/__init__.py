"""Job performance monitoring: system monitor logs and recorded run times."""
