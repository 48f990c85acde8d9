"""Plans of the mart: conformance, dimensions, facts, the load, and the cube."""
