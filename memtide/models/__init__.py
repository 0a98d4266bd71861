"""Models trained on historical host memory readings."""
