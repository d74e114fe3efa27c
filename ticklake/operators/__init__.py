"""DataFrame -> DataFrame operators of the tick pipeline."""
