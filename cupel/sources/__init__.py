"""Storage I/O: raw inputs, warehouse tables, CSV exports and scratch space."""
