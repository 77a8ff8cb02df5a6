"""docshift: load document collections into relational tables with Spark, and check the result.

The library is a set of DataFrame operators:

* ``docshift.sources``    read a collection export, filter and project it, split it into key ranges;
* ``docshift.functions``  column expressions for load text, key tokens, JSON keys and error classes;
* ``docshift.operators``  mapping, encoding, keyed merges, validation and ledger/log reports;
* ``docshift.plans``      whole jobs: migrate, resume, the run ledger, sinks and the named reports;
* ``docshift.streaming``  continuous loads and diagnostics on Structured Streaming.
"""

__version__ = "0.1.0"
