"""DataFrame-to-DataFrame operators: plays, matching, star builders, checks, sketches."""
