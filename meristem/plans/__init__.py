"""Jobs that write tables: the full batch run and the incremental loads."""
