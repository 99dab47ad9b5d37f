"""Read landing files and raw tables, and publish tables safely."""
