"""Generic DataFrame operators with no ticket-specific logic: joins, ranking, sampling and clustering."""
