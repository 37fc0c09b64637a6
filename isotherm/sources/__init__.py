"""Readers and writers for input tables, landing files, versioned tables, databases and the weather API."""
