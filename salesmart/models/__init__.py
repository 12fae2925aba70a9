"""Statistical models fitted to the data mart."""
