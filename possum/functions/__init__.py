"""Column builders shared by the operators: segments, day types, amounts."""
