"""Ingestion of fetched API pages into bronze tables, and stable views over those tables."""
