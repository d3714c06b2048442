"""Reading and writing stored data: tables, CSV files, INSERT scripts,
report documents and the change stream."""
