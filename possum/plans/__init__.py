"""Jobs: read the tables of a folder, run an operator, optionally write it."""
