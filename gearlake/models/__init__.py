"""Models that impute missing catalogue data, each evaluated on held-out data."""
