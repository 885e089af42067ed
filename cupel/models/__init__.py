"""Models trained on the data to detect quality issues that fixed rules cannot express."""
