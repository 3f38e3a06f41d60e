"""Where data comes from and goes to: lake tables, the curated index and the object store."""
