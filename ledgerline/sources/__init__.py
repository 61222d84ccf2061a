"""Reading the input tables and files, and writing the storage zones."""
