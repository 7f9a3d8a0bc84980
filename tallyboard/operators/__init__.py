"""Generic DataFrame operations with no business logic: windows, joins, ranking and graphs."""
