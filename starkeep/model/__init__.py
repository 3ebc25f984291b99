"""Schema definitions for source tables, warehouse tables and dimensions."""
