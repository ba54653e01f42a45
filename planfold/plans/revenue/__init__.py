"""Revenue projections from volume, using listed take rates or rates fitted to operations."""
