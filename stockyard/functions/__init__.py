"""Column-level helpers: label normalisation, trading dates and JSON kinds."""
