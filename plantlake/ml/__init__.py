"""Models trained on the feature table and the stop log.

The cardinality of machines, products and reasons grows with the data, so their learned parameters
are stored as tables and joined, never collected to the driver. Only fixed-size models use MLlib.
"""
