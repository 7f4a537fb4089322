"""Service desk models: silver tickets, gold marts, dashboard reports and ticket history."""
