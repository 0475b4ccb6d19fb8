"""Entity resolution: detect duplicate customer and product records."""
