"""saleslake: a PySpark retail lakehouse.

Raw retail feeds land as Parquet (bronze), are cleaned into a star schema
(silver) and summarised into marts (gold) that can be served as stable pages
or chart datasets. Everything is a DataFrame function, so Catalyst plans it.
"""

__version__ = "0.1.0"
