"""End-to-end jobs for ingestion, exploratory analysis, forecast studies and table maintenance."""
