"""Training, persistence and scoring of boosted tree models on Spark."""

from pyspark import cloudpickle

from pricepanel.ml import blocks, losses, outcomes, panels, splitting, trees

# These modules run on executors. Pickle them by value so that executors need only
# NumPy and Arrow installed, not this package.
for _module in (blocks, losses, outcomes, panels, splitting, trees):
    cloudpickle.register_pickle_by_value(_module)
