"""Training, evaluation, persistence and inference for late-delivery models."""
