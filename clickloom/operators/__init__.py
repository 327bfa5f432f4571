"""DataFrame transformations for sample building, training, scoring, metrics and reports."""
