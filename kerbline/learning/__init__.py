"""Feature tables and MLlib models for predicting high-ticket days and violation codes."""
