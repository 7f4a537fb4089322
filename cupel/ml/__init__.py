"""Ticket features and models: SLA breach risk, category prediction and volume forecasting."""
