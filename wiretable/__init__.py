"""wiretable: HTTP ingestion and delivery over Spark tables.

A DataFrame of requests goes in; executors build URLs, headers and bodies, make the
calls, and a DataFrame of typed replies comes out, with every failure kept as a
queryable row. Stored replies can be classified, decoded and analysed without calling
again.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on any executor run
    them without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
