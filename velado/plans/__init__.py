"""Ready-made jobs over a folder of tables."""
