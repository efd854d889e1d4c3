"""Implicit-feedback recommendations.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback
Datasets" (ICDM 2008): every visitor and item has a factor vector, and their dot product estimates a
preference of 1 for rated pairs and 0 for all others, with confidence ``1 + alpha * rating``.
"""

from pyspark import cloudpickle

from aislewise.recommender import kernels

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)
