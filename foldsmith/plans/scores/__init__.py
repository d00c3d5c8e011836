"""Jobs that aggregate, evaluate and publish the raw outputs of external classifiers."""
