"""Pure DataFrame transformations for each layer, shared by batch and streaming jobs."""
