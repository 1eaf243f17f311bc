"""Model training, validation, tuning, ensembling and persistence.

Fitting an *estimator* (a base learner, or a voting, stacking or calibration wrapper) on a training set produces a
*forecaster*, which adds team 1's win probability to feature rows. Models requested together share passes
over the data, regardless of their folds and segments; see :mod:`.passes`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
