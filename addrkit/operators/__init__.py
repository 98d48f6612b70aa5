"""DataFrame-to-DataFrame steps: cleaning, lookups, geocoding, summaries, tax, polygons,
profiles, sampling, sets, clusters and the postcode model."""
