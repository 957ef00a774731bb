"""Turns startup-funding news into ranked sales leads with PySpark.

    fetched pages -> raw records -> clean leads -> scored leads -> lead table -> search, dashboard, export
                          `-> raw archive

Package layers, from lowest to highest:

* ``functions``: column expressions that parse individual values.
* ``sources``: readers, writers and the versioned folders that jobs commit to.
* ``scaling``: skew-resistant joins, sorts and graph operations.
* ``operators``: business logic, implemented as DataFrame transformations.
* ``plans`` and ``streaming``: restartable jobs that read, transform and commit data.
* ``queries``: predefined queries over a folder of input tables.
"""

__version__ = "0.1.0"
