"""DataFrame-to-DataFrame transformations. They write no data other than scratch files.

Most are lazy and only build a query plan. The graph algorithms, and operators that first need a
size, cutoff or bound, trigger Spark jobs when called.
"""
