"""quarry: reusable Spark jobs for sales, credit-risk, ride-usage and loan-book reporting.

Every transform is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own DataFrame API, so Catalyst can push filters to
the scan, prune columns and plan shuffles. Input/output functions live in
``quarry.sources`` and ``quarry.sinks``; reports and jobs in ``quarry.plans``;
streaming jobs in ``quarry.streaming``.
"""

__version__ = "0.1.0"
