"""Relational building blocks: ``DataFrame -> DataFrame`` functions.

* ``popularity``      - track keys, play counts, first plays, top/bottom labelling
* ``history``         - loading, cleaning and profiling the play history
* ``lookups``         - reducing lookup responses and joining them to tracks and plays
* ``charts``          - chart tables, min-max rescaling and feature profiles
* ``listening``       - listener, artist, track and calendar statistics
* ``sketches``        - HLL distinct counts, approximate quantiles, heavy hitters
* ``ranking``         - top-N overall or per group
* ``split``           - exact seeded train/test split and z-scoring
* ``evaluation``      - soft voting and classification metrics
* ``model``           - the MLlib forest + network ensemble
* ``listener_models`` - per-listener models fitted by grouped aggregates
* ``catalog``         - catalogue filters, wildcard search, seeded draws, candidates
"""
