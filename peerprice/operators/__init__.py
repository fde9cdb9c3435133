"""DataFrame transformations from raw listings to flags and briefs, plus shared helpers."""
