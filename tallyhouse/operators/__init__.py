"""Generic DataFrame transformations, independent of the baseball and billing domains."""
