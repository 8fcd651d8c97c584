"""Jobs composed from the operators: the layered build, loads, rebuilds."""
