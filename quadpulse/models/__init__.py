"""Models trained on the action log."""
