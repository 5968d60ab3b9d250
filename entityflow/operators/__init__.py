"""DataFrame-to-DataFrame transforms, grouped by the data they work on."""
