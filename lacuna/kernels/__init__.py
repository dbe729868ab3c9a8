"""NumPy kernels that run inside Spark tasks on blocks of bounded size.

The modules are pickled by value with the tasks that use them, so executors need NumPy, pandas and PyArrow
but not this package. For that reason they must not import from the rest of the package.
"""

from pyspark import cloudpickle

from lacuna.kernels import arrays, trees

for _module in (
    arrays,
    trees,
):
    cloudpickle.register_pickle_by_value(_module)
