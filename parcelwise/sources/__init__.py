"""I/O for source tables, CSV, JDBC and output directories."""
