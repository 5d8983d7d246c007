"""DataFrame transformations for each pipeline stage, from raw requests to delivered counts."""
