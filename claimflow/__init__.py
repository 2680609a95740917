"""claimflow: healthcare-claims cleaning, cohort building and data-quality jobs on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``functions``  - native column expressions (drug-code cleaning, date and amount parsing).
* ``sources``    - readers and writers: claim tables, CSV and Parquet folders, spreadsheet workbooks.
* ``operators``  - table operations: de-duplication, unpivot, skew-safe joins, quality checks,
                   sketches, volume monitors, alias matching and connected components.
* ``plans``      - end-to-end jobs built from the operators: the cohort, the cleaning layers,
                   quality gates, the warehouse load and identity resolution.
* ``streaming``  - Structured Streaming versions of the staging, cleaning and monitoring jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send claimflow's own functions to Python workers by value.

    Arrow-batched functions (the workbook decoder, the streaming state
    functions, the match model's scorer) are pickled with their code, so
    executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
