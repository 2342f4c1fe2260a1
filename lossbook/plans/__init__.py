"""Jobs and reports, with one package per domain.

In each package, ``job`` modules write to a warehouse, ``queries`` runs the jobs and reports on a
directory of input tables, and ``sql`` holds their plain SQL equivalents. The remaining modules
contain DataFrame transformations.
"""
