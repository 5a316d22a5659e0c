"""Second-order gradient boosting on Spark that trains many models at once (Chen and Guestrin, 2016).

MLlib's boosting supports neither Hessians nor missing values, and runs one job per level of every
tree of every model. Here, all models in a hyperparameter search share each pass over the data.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
