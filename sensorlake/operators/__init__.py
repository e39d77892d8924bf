"""DataFrame -> DataFrame operators of the sensor jobs; each works in batch and, where noted, on streams."""
