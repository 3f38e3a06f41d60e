"""End-to-end jobs over a lake folder: reports, migration, reconciliation and SQL."""
