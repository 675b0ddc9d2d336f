"""DataFrame → DataFrame operators of the flow pipeline."""
