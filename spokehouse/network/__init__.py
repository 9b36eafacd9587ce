"""Network analysis of stations connected by rides."""
