"""Cupel transforms raw SaaS records into bronze, silver and gold tables with Spark."""
