"""contrail: batch and streaming analytics over on-time flight records and text, on Spark.

The package answers three families of questions with ordinary DataFrame plans:

* two-leg itineraries (same-day ORD -> hub -> JFK connections and their delays),
* monthly arrival delay per airline, from typed records, raw CSV lines or a keyed table,
* word counts of words with a chosen set of initials, written one output per initial.

Operators are ``DataFrame -> DataFrame`` and ``Column -> Column`` functions; readers and writers
live in :mod:`contrail.sources` and :mod:`contrail.sinks`; ready-made queries over a folder of
tables live in :mod:`contrail.plans`; incremental versions live in :mod:`contrail.streaming`.
"""

__version__ = "0.1.0"
