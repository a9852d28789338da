"""Models trained on labelled claims, used to tune the fixed rules or as challenger models."""
