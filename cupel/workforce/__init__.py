"""Cross-system models of staff and their tickets, deals and tracker issues."""
