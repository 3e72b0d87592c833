"""trackfold: fleet analytics for indoor-robot navigation logs on Apache Spark.

Aligns estimated trajectories with ground truth, computes localization and motion
metrics, labels anomalous runs, describes runs by floor-plan geometry, trains
classifiers that forecast anomalies and distils them into readable rules.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need no copy of the package on their path: the ``mapInPandas``
    and ``applyInPandas`` steps carry their own code.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
