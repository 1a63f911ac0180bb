"""DataFrame operators: conform, fact assembly, keys, features, scoring, measures, rankings, reports, contracts, profiles, classification and sketches."""
