"""Generic DataFrame operators shared by all entities."""
