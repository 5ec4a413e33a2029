"""End-to-end plans: search, result cards, batch search, ingest, layouts."""
