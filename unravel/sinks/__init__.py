"""Writers: landed tables, statement tables and previews."""
