"""ledgerflow: Spark-native batch and streaming jobs for benefit payments, card
transactions and product reviews.

The library is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions (``functions``, ``operators``), readers and writers (``sources``,
``sinks``), streaming jobs (``streaming``), a text model (``models``) and named
end-to-end queries over a folder of tables (``plans``).
"""

__version__ = "0.1.0"
