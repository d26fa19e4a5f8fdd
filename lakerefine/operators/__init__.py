"""DataFrame operators: cleaning, counting, quality rules, profiles, lookups."""
