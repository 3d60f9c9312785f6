"""revcell: batch jobs that publish per-phone-number attribute tables as a
reverse index of (key, attribute, value) documents and as a sparse
wide-column cell store, written as Spark DataFrame plans.

Subpackages:
    functions  -- Column expressions: trimming, key rules, document ids, epochs
    sources    -- table scans, the schema registry, shared storage folders
    operators  -- DataFrame to DataFrame building blocks (unpivot, cells, ...)
    sinks      -- index and cell-store writers
    plans      -- whole jobs and reports built from the operators
    streaming  -- Structured Streaming variants of the loads
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    # Python code that runs on executors (Arrow batch encoders, HTTP
    # delivery, stateful stream functions) is pickled by value, so the
    # executors need not have this package installed.
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_with_tasks()
