"""Spark jobs for an electoral roll that is published as periodic full snapshots.

``rollbook.jobs`` holds the entry points. They are built from ``sources`` (readers), ``functions``
(column expressions), ``operators``, ``analytics`` and ``models`` (DataFrame transformations), and
``plans`` and ``streaming`` (pipelines that publish tables through ``storage``).
"""

__version__ = "0.1.0"
