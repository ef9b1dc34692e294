"""alphapanel: equity factor research on (symbol, date) panels, built on Spark.

The library lands raw vendor feeds, resamples them to a monthly grid, computes
fundamental and technical factors, prepares walk-forward model matrices, fits
MLlib models, turns scores into portfolio weights and evaluates those weights
with a fractional-share backtest. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it; nothing is looped over symbols on the
driver.
"""

__version__ = "0.1.0"
