"""Generic DataFrame operators: typed nesting, unnest, ordered runs and sketches."""
