"""Jobs that predict purchase propensity from user profiles and tag histories."""
