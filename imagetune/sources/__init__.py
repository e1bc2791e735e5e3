"""Reading and writing files, tables, snapshots and logs."""
