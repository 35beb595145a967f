"""Data I/O: source layouts, CSV files, persisted tables and temporary storage."""
