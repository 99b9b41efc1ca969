"""Table operators: cleaning, deduplication, ordered neighbours, features, reshaping, checks, profiles."""
