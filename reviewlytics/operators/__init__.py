"""DataFrame transformations for cleaning, scoring, modelling, loading and reporting."""
