"""Column-expression helpers: value coercion, JSON checks and date parsing."""
