"""DataFrame transformations shared by the loads, analyses and streams."""
