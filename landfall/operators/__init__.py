"""DataFrame transformations that are independent of configs, storage paths and catalogs."""
