"""Storage-independent DataFrame transformations.

Argument naming conventions:

* ``feed``, ``messages``, ``log``: rows from a single activity log.
* ``events``: the union of both logs, distinguished by a ``service`` column.
* ``points``: time series in long format, one ``metric, ts, value`` row per series and timestamp.
"""
