"""Training, persistence and inference for the MLlib voting ensemble."""
