"""Complete jobs over a folder of tables: read, compute, publish, return."""
