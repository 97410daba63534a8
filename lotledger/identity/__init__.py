"""Entity resolution: finding asset IDs that refer to the same property."""
