"""Aggregations using bounded-size sketches, where exact methods would need a large shuffle."""
