"""Models that impute missing profile values, score candidate duplicates and cluster locations."""
