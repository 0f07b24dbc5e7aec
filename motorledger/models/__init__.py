"""Models that estimate values not observed in the data, each reported with a simple baseline."""
