"""Domain-agnostic DataFrame operators. To tolerate skew, none routes all rows for a key through a single task."""
