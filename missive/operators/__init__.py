"""DataFrame -> DataFrame operators of the correspondence pipeline."""
