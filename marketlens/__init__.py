"""marketlens: marketplace and operations analytics on Spark DataFrames.

Three workloads share one library:

* flash-offer analytics (conversion, sell-through, pricing, stock, competition),
* product-title similarity (cleaning, vectors, distributed pair search, clustering),
* predictive maintenance on device telemetry (window features, labels,
  imbalanced training and cost-aware evaluation of alerts).

Every operator is a function from DataFrame to DataFrame; jobs in
``marketlens.plans`` read a data folder and return lazy results.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_closures()
