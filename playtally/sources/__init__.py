"""Input tables with declared schemas, and the versioned table store."""
