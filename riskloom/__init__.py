"""Payment risk analytics on PySpark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles
storage I/O, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

from riskloom.settings import ReviewLimits, Rules

__all__ = ["ReviewLimits", "Rules"]
