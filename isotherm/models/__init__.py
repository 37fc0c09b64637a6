"""Statistical models fitted to temperature series."""
