"""The only Python code that runs on executors: sequential training and ordered weight lookup.

These modules depend only on NumPy, pandas and Arrow and are pickled by value with each task, so
executors do not need the package installed.
"""

from pyspark import cloudpickle

from clickloom.kernels import learner, weights

cloudpickle.register_pickle_by_value(learner)
cloudpickle.register_pickle_by_value(weights)
