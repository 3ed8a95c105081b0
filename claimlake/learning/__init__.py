"""Small deterministic models, fitted by aggregation and stored as tables."""
