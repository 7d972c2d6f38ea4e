"""DataFrame -> DataFrame steps: parsing, dedup, incremental upsert, lookups and checks."""
