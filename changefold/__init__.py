"""Change data capture on Spark: build current-state tables, joins and changelogs from JSON change events."""

import sys

from pyspark import cloudpickle

from changefold.entity import Entity, Field, KeyJoin

__all__ = ["Entity", "Field", "KeyJoin"]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
