"""Writers for warehouse tables, catalog tables and plain files."""
