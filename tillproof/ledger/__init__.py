"""Business rules implemented as lazy DataFrame transformations, shared by batch and streaming jobs."""
