"""Approximate aggregations using bounded-size sketches, for when an exact result isn't worth the shuffle."""
