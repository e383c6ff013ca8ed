"""Table operators that take any DataFrame and the names of the columns to process.

Reports are functions that return a long-format table. Transformations that learn from the data are
``Step`` classes: ``fit`` collects a bounded set of statistics, and ``transform`` is a projection.
"""
