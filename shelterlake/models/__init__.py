"""Models trained on warehouse data to predict adoption probability, length of stay and intake."""
