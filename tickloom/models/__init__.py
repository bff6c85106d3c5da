"""Statistical models fitted to the stored ticks."""
