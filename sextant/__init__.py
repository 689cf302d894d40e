"""sextant: text, graph and automaton analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sextant.functions`` - Column expressions (tokenizing, lengths, formatting).
* ``sextant.sources`` - readers for tables, text files and edge/vertex files,
  and the writers that publish results.
* ``sextant.operators`` - DataFrame-in, DataFrame-out operators (word counts,
  shortest paths, automaton minimization, ...).
* ``sextant.plans`` - complete jobs over a folder of tables: read, run the
  operators, write the outputs, return the result.
* ``sextant.streaming`` - Structured Streaming versions of the text jobs.
"""

__version__ = "0.1.0"
