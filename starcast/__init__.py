"""Rating analytics and recommenders on PySpark.

``functions`` contains column expressions, ``sources`` contains readers and writers, and ``operators`` and ``models``
contain DataFrame transformations. ``plans`` and ``streaming`` combine them into batch and streaming jobs.
"""

__version__ = "0.3.1"
