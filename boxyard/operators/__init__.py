"""Table-agnostic DataFrame operators: joins, ranking, validation, propagation."""
