"""ringside: point-in-time analytics for head-to-head contests on Spark.

The package turns stored statistics pages of a combat-sports site into raw
tables, cleans them into typed tables, rolls rounds up into bout sides and
computes history features that only use what was known before each bout.
It also keeps a long-format statistics store, profiles distributions and
trains MLlib models that score upcoming matchups.

Every public function takes and returns Spark DataFrames; nothing is
collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
