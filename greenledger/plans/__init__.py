"""Report plans that live in the catalog: the published view and its installer."""
