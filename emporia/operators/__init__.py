"""DataFrame-to-DataFrame transformations of the shop's topics and tables."""
