"""DataFrame -> DataFrame building blocks; each chains with ``DataFrame.transform``."""
