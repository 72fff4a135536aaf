"""End-to-end jobs and reports over the bronze and export tables."""
