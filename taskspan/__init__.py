"""taskspan: Spark-native analytics of how long operational tasks take.

The first use is warehouse picking: pickers walk tours with a cart of order
boxes and scan the start and end of every pick.  The package turns landed pick
logs into a cleaned, de-duplicated pick table, derives durations and frequency
features, summarises them, flags outliers by clustering, fits a random forest
on a chronological split and scores stored or fitted forecasts.

Every public function is a lazy DataFrame -> DataFrame (or Column -> Column)
transformation, so Catalyst plans the whole job and the work runs on the
cluster.  ``taskspan.plans`` holds ready-made jobs that read the tables of one
folder and return a result DataFrame.
"""

__version__ = "0.1.0"
