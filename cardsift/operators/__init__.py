"""DataFrame-to-DataFrame transformations that are independent of table storage.

Most are lazy. Those that need a global ordering trigger jobs and materialize intermediate results.
"""
