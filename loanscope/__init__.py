"""loanscope: credit-risk features, training and scoring as Spark jobs.

The library turns a consumer lender's loan history into per-loan borrower
features, balances and splits training data, trains and evaluates a random
forest, and looks up or scores borrowers from tables and request streams.
Everything runs as DataFrame, MLlib and Structured Streaming jobs.

Subpackages:

* ``sources``   readers for the loan history, CSV drops, request logs and
                feature files, and the sinks that write results;
* ``functions`` column expressions (date parsing, flags, request bodies,
                seeded random draws);
* ``operators`` DataFrame-to-DataFrame building blocks (running scans,
                features, snapshots, merges, lookups, sampling, metrics,
                the forest);
* ``plans``     whole jobs over a folder of tables, one function per job;
* ``streaming`` the continuous versions of lookup, scoring and merges.
"""

__version__ = "0.2.0"
