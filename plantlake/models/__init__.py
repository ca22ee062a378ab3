"""Silver-to-Gold transformations: staging models, the star schema, the feature table and their checks."""
