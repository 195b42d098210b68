"""DataFrame transformations. They may use the shared workspace, but write no output."""
