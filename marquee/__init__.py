"""Film and television catalogue analytics on Apache Spark.

The library reads a catalogue of titles, localised names, people, credits,
episodes, ratings and a daily ratings feed, and answers questions about it as
functions from DataFrames to a DataFrame.  Every report is a declarative
Spark plan, so Catalyst prunes columns, pushes filters into the scan and picks
join strategies; the same code runs on a laptop or on a cluster.

Layout:

- ``marquee.sources``: table schemas, readers and CSV writers.
- ``marquee.functions``: column expressions (list text, decades, null markers,
  text normalisation).
- ``marquee.operators``: reusable DataFrame operators (top-n per group,
  arg-max per key, pair generation, graph propagation, sketches).
- ``marquee.plans``: the reports themselves, grouped by subject.
- ``marquee.streaming``: Structured Streaming jobs over the ratings feed.
- ``marquee.jobs``: one ``run_<report>(spark, root)`` function per report
  that reads the catalogue under ``root`` and returns the result.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
