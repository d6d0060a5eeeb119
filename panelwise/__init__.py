"""panelwise: daily factor research on Spark.

The library turns vendor price files, fundamentals and listings into a
date x asset panel, evaluates cross-sectional and time-series signal
operators on it, and builds a five-style risk model (long/short style
returns, regressions, covariances and rolling loadings) -- all as
DataFrame plans that Catalyst optimises and that partition by asset or by
date.

Sub-packages
------------
sources     readers for vendor layouts and the bundle store
operators   calendars, cleaning rules, as-of/dense joins, regressions
functions   signal vocabulary (scalar, cross-sectional, time-series, factors)
plans       end-to-end jobs that read a folder of tables and return a result
streaming   incremental upserts of filings and price deliveries
"""

__version__ = "0.1.0"
