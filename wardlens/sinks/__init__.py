"""Writers for decimal-comma CSV, updatable tables and SQL warehouses."""
