"""Read-only reports on usage, the fleet and individual rides."""
