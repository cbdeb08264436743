"""DataFrame transformations for each layer, from raw responses to gold."""
