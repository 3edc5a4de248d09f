"""Transform downloaded report files into an entity-by-month panel."""
