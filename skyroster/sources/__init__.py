"""Reading and writing the stored tables and the raw feeds."""
