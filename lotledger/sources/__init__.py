"""I/O for input tables, landed files, the snapshot archive, the store and exports."""
