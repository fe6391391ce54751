"""Machine learning on the run log: failure prediction and root cause clustering of errors."""
