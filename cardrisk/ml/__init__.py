"""Model training, scoring, bundles, run records and explanations."""
