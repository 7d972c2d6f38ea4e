"""Feed tables, the layered warehouse, landing folders and the tick topic."""
