"""Data I/O: schema definitions, CSV import and export, archives and stored tables."""
