"""Column expressions for cells, names and file contents. Only ``matching`` runs outside the JVM."""
