"""Models trained on patient feature sets. Every model is stored as plain tables."""
