"""CRM models: customer contacts, and deals linked to their staff owners."""
