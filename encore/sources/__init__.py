"""Reading inputs and writing datasets and catalog tables."""
